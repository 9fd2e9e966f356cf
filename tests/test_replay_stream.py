"""Dead letters replayed as a stream from a table that grows between runs."""

import datetime as dt
import uuid

from sluice.operators.deadletter import DEADLETTER_SCHEMA
from sluice.plans import deadletters
from sluice.plans.inputs import Inputs
from sluice.sources.tables import Warehouse, stream_table


def test_same_rows_as_the_batch_replay(spark, small_tables):
    inputs = Inputs(spark, small_tables)
    outcomes = deadletters.replay_outcomes(inputs, inputs.table("error_records"))
    want = sorted(str(r.row) for r in outcomes.where("outcome = 'replayed'").collect())
    found = deadletters.deadletter_replay_stream(spark, small_tables)
    assert want and sorted(map(str, found.collect())) == want


def test_a_restart_takes_up_new_rows_only(spark, small_tables, tmp_path):
    inputs = Inputs(spark, small_tables)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", prefix=f"t{uuid.uuid4().hex[:8]}_")

    def add(*payloads):
        # Made-up dead letters, each with an old refusal that no longer matters.
        rows = [(dt.datetime(2026, 3, 2), None, p, None, '{"reason": "unknown_field"}', None) for p in payloads]
        spark.createDataFrame(rows, DEADLETTER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/errors")

    def replay():
        records = stream_table(spark, f"{tmp_path}/errors", DEADLETTER_SCHEMA)
        deadletters.start_replay(inputs, records, warehouse, f"{tmp_path}/checkpoint").awaitTermination()
        return sorted(r.id for r in warehouse.read(deadletters.ACCOUNTS_TABLE).select("id").collect())

    add(b'{"id": 1, "name": "a"}', b'{"id": 1, "name": "a"}', b'{"id": "x"}', None, b"[]")
    assert replay() == [1, 1]
    assert replay() == [1, 1]
    add(b'{"id": 2, "name": "b"}', b"{")
    assert replay() == [1, 1, 2]
    assert spark.read.parquet(f"{tmp_path}/errors").count() == 7
