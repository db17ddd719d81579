"""Track the log rows a job has processed, so that each is counted exactly once across runs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    length,
    lit,
    shiftleft,
    shiftright,
    zeroifnull,
)

from wiredesk.sources.scratch import materialize
from wiredesk.sources.store import TableStore, Table
from wiredesk.sources.tables import repartition_small_scan

# An ID's low bits are its offset within a 64-bit word; the remaining bits are the word index.
_BIT_OFFSET_BITS = 6


@dataclass(frozen=True)
class ProcessedIdTracker:
    """An exact bitmap of the IDs in one log that committed batches have processed.

    Attributes:
        holds_xml: whether rows are costly enough to parse to justify ``repartition_small_scan``.
        job: the job type that processes the rows, if other job types must not share its state.
        per: non-null, low-cardinality columns that distinguish rows with the same ID.
    """

    name: str
    id_column: str
    holds_xml: bool = False
    job: str | None = None
    per: tuple[str, ...] = ()

    @property
    def table(self) -> Table:
        name = f"{self.name}_by_{self.job}" if self.job else self.name
        return Table(name, keys=("word", *self.per), merge=bit_or)

    def by(self, job: str) -> ProcessedIdTracker:
        """Return a tracker scoped to one job type, which rejects state written by another.

        The other job's gates would already have consumed the changes this job needs to process.
        """
        return replace(self, job=job)

    def entry(self, df: DataFrame) -> dict[Table, DataFrame]:
        """Return the update that marks ``df`` as processed, to be committed with its results."""
        return {self.table: self._bitmap(df)}

    def once(
        self,
        store: TableStore,
        df: DataFrame,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
    ) -> dict[Table, DataFrame]:
        """Apply ``transform`` to unprocessed rows and return updates for ``table`` and the tracker.

        Intended for small, preselected inputs, which are anti-joined directly against the bitmap.
        """
        if store.has(self.table):
            min_id, max_id = self._id_range(df)
            if max_id is None:
                return {}
            df = self._join(df, self._versions(store, min_id, max_id), "left_anti")
        return {table: transform(df), **self.entry(df)}

    def untaken(self, store: TableStore, scan: DataFrame) -> DataFrame | None:
        """Return the unprocessed rows, or None if committed batches have processed them all.

        IDs increase with arrival order, so nearly all new rows are above the high-water mark. That
        filter is pushed down to the scan, which avoids rereading the text of old rows. Lower IDs
        are checked against the bitmap word by word, so late rows are not mistaken for duplicates.
        """
        self._refuse_other_jobs(store)
        df = repartition_small_scan(scan, self.id_column) if self.holds_xml else scan
        if not store.has(self.table):
            return df
        min_id, max_id = self._id_range(scan)
        if max_id is None:
            return None
        versions = self._versions(store, min_id, max_id)
        max_id_in_word = shiftleft("word", _BIT_OFFSET_BITS) + (
            length(F.bin("bits")) - 1
        )
        (high_water_mark,) = versions.agg(F.max(max_id_in_word)).first()
        if high_water_mark is None or high_water_mark < min_id:
            return df

        is_older = col(self.id_column) <= high_water_mark
        join_keys = list(self.table.keys)
        processed_bitmap = versions.groupBy(*join_keys).agg(
            bit_or("bits").alias("taken")
        )
        late_bits = col("bits").bitwiseAND(bitwise_not(zeroifnull("taken")))
        older_bitmap = self._bitmap(scan.where(is_older)).join(
            processed_bitmap, join_keys, "left"
        )
        late_bitmap = older_bitmap.where(late_bits != 0).select(
            *join_keys, late_bits.alias("bits")
        )
        if late_bitmap.isEmpty():
            return df.where(~is_older) if max_id > high_water_mark else None
        late_rows = self._join(
            scan.where(is_older), materialize(late_bitmap), "left_semi"
        )
        return df.where(~is_older).unionByName(late_rows)

    @property
    def _word(self) -> Column:
        return shiftright(col(self.id_column).cast("long"), _BIT_OFFSET_BITS)

    @property
    def _bit(self) -> Column:
        bit_offset = col(self.id_column).bitwiseAND(2**_BIT_OFFSET_BITS - 1).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_offset)

    def _id_range(self, df: DataFrame) -> Row:
        return df.agg(F.min(self.id_column), F.max(self.id_column)).first()

    def _versions(self, store: TableStore, min_id: int, max_id: int) -> DataFrame:
        in_range = col("word").between(
            min_id >> _BIT_OFFSET_BITS, max_id >> _BIT_OFFSET_BITS
        )
        return store.versions(self.table).where(in_range)

    def _join(self, df: DataFrame, bitmap: DataFrame, how: str) -> DataFrame:
        """Join each row to the bitmap words in which its bit is set."""
        conditions = [
            self._word == col("_word"),
            *(col(name) == col(f"_{name}") for name in self.per),
            self._bit.bitwiseAND(col("_bits")) != 0,
        ]
        return df.join(
            bitmap.toDF(*(f"_{name}" for name in bitmap.columns)), conditions, how
        )

    def _bitmap(self, df: DataFrame) -> DataFrame:
        grouped = df.groupBy(self._word.alias("word"), *self.per)
        return grouped.agg(bit_or(self._bit).alias("bits"))

    def _refuse_other_jobs(self, store: TableStore) -> None:
        for name in store.state.names() if self.job else ():
            if name.startswith(self.name) and not name.startswith(self.table.name):
                raise ValueError(
                    f"{store.state.path} holds the state of another kind of job ({name}), whose "
                    f"gates would hide changes from {self.job}; use a state folder for each"
                )
