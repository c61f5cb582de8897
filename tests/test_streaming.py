import datetime as dt
import os

from conftest import rows

from macrolens.operators import cleaning, trades
from macrolens.streaming import jobs as S

T0 = dt.datetime(2026, 7, 1, 6, 0, 0)
PAYLOAD_SCHEMA = "response_id bigint, series_id string, source string, block_no int, http_status int, body string, fetched_at timestamp"


def _write_batches(spark, batches, schema, folder):
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={i}"))


def test_payload_stream_equals_batch_and_survives_restart(spark, tmp_dir):
    # Made-up responses: block 1 first fails, then a later response fixes it.
    b1 = [(1, "s", "BCB", 0, 200, '[{"data":"01/01/2020","valor":"1"}]', T0), (2, "s", "BCB", 1, 500, "", T0)]
    b2 = [(3, "s", "BCB", 1, 200, '[{"data":"01/01/2021","valor":"2"},{"data":"01/01/2020","valor":""}]', T0)]
    src = os.path.join(tmp_dir, "landing")
    _write_batches(spark, [b1], PAYLOAD_SCHEMA, src)
    state, ckpt = os.path.join(tmp_dir, "state"), os.path.join(tmp_dir, "ckpt")
    first = S.stream_payload_ingest(spark, S.file_stream(spark, src, 1), state, ckpt)
    assert first.count() == 0
    _write_batches(spark, [b1, b2], PAYLOAD_SCHEMA, src)
    final = S.stream_payload_ingest(spark, S.file_stream(spark, src, 1), state, ckpt)
    full = cleaning.clean_series(spark.createDataFrame(b1 + b2, PAYLOAD_SCHEMA))
    assert rows(final) == rows(full) and len(rows(full)) == 2


def test_trade_stream_updates_bars_for_late_cancels(spark, tmp_dir):
    schema = ("trade_id bigint, ticker string, trade_ts timestamp, price double, quantity bigint, "
              "trade_type string, ref_trade_id bigint, received_at timestamp")
    t = dt.datetime(2020, 1, 2, 10)
    b1 = [(1, "A", t, 10.0, 1, "regular", None, t), (2, "A", t + dt.timedelta(hours=1), 12.0, 1, "regular", None, t)]
    b2 = [(3, "A", t + dt.timedelta(days=2), 12.0, 1, "cancel", 2, t + dt.timedelta(days=30)),
          (1, "A", t, 10.0, 1, "regular", None, t)]
    src = os.path.join(tmp_dir, "trades")
    _write_batches(spark, [b1, b2], schema, src)
    got = S.stream_trade_daily_bars(spark, S.file_stream(spark, src, 1), os.path.join(tmp_dir, "s"), os.path.join(tmp_dir, "c"))
    want = trades.ticker_daily_bars(trades.clean_trades(spark.createDataFrame(b1 + b2, schema)))
    assert rows(got) == rows(want) and rows(got, "close", "n_trades") == [(10.0, 1)]
