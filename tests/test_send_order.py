"""Test that sorting the outbox into send order does no redundant work."""

from tests.tables import item, make_poll, publisher, make_subscriber, write_tables
from wiredesk.plans import tables
from wiredesk.plans.delivery import NUMBERED_STEPS, FeedDelivery
from wiredesk.sources.store import TableStore
from wiredesk.sources.tables import InputTables


def test_requests_are_built_and_sorted_once(spark, tmp_path, monkeypatch):
    plans, original_write = {}, TableStore._write

    def capture_plan(store, table, df, output_dir):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        original_write(store, table, df, output_dir)

    monkeypatch.setattr(TableStore, "_write", capture_plan)
    input_dir = write_tables(
        tmp_path,
        publishers=[publisher("town")],
        subscribers=[make_subscriber("north", "town")],
        feed_polls=[make_poll(1, "town", item("a"))],
    )
    store = TableStore(spark, f"{tmp_path}/store")
    FeedDelivery(InputTables(spark, input_dir), store, in_send_order=True).run()
    assert "Join" not in plans[NUMBERED_STEPS]
    assert plans[tables.OUTBOX].count("Sort [delivered_key") == 1
    (counts,) = store.read(NUMBERED_STEPS).collect()
    assert (counts.steps, counts.post_step) == (store.read(tables.OUTBOX).count(), 0)
