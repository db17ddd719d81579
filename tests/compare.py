"""Helpers for comparing query results with expected rows, ignoring row order."""

from collections import Counter

from wiredesk.plans import tables


def collect_rows(df):
    """Collect rows as dicts, preserving timezone-naive timestamps exactly as stored."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, ignoring keys that are not its columns."""
    columns = df.columns
    actual_counts = _count_rows(collect_rows(df), columns)
    expected_counts = _count_rows(expected, columns)
    extra, missing = (
        sorted(rows.elements(), key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not extra and not missing, (
        f"{columns}\n{len(extra)} unexpected, such as {extra[:2]}\n"
        f"{len(missing)} missing, such as {missing[:2]}"
    )


def read_error_reasons(store, table):
    return sorted(
        (row["stage"], row["reason"]) for row in collect_rows(store.read(table))
    )


def read_state_fields(store):
    fields = collect_rows(tables.load_state(store).fields())
    return {(row["state_key"], row["field_name"]): row["field_value"] for row in fields}


def _count_rows(rows, columns):
    return Counter(tuple(_to_hashable(row[name]) for name in columns) for row in rows)


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return round(value, 10) if isinstance(value, float) else value
