"""Bursts of card use: streamed in several batches with a restart, and against a plain loop over all transactions."""

import datetime as dt
import random

from cardlake import schemas
from cardlake.streaming.common import landing_stream
from cardlake.streaming.jobs import burst_parts, card_bursts, stream_card_bursts
from tests.compare import rows_equal, spark_rows

GAP, START = dt.timedelta(minutes=30), dt.datetime(2018, 3, 1, 23)


def arrival(key, card, minutes, value):
    return (key, "1", "3", "2018", card, 1, 1, "Gas", value, START + dt.timedelta(minutes=minutes), None)


def loop(rows):
    result, first = [], {}
    for r in rows:
        if r[0] is not None and r[4] is not None:
            first.setdefault(r[0], r)
    for card in {r[4] for r in first.values()}:
        runs = []
        for r in sorted((r for r in first.values() if r[4] == card), key=lambda r: r[9]):
            if runs and r[9] - runs[-1][-1][9] <= GAP:
                runs[-1].append(r)
            else:
                runs.append([r])
        for run in (run for run in runs if len(run) >= 4):
            values = [r[8] for r in run if r[8] is not None]
            result.append((card, run[0][9], run[-1][9], len(run), sum(values) if values else None))
    return result


def test_streamed_bursts_are_those_of_a_plain_loop(spark, tmp_path):
    rng = random.Random(3)
    rows = [arrival(i, rng.choice(["1", "2", " 1", None]), rng.randint(0, 3000), rng.choice([None, 2.5, -1.0, 10.25])) for i in range(300)]
    # Exactly 30 minutes apart is still one burst; a microsecond more is not.
    rows += [arrival(1000 + i, "edge", 30 * i, None) for i in range(5)]
    late = list(arrival(1005, "edge", 150, 1.0))
    late[9] += dt.timedelta(microseconds=1)
    # Rows come in any order, so later files connect bursts of earlier ones; resends with other values do not count.
    rng.shuffle(rows)
    batches = [rows[:100], rows[100:200] + rows[:20], [*rows[200:], tuple(late), arrival(rows[0][0], "1", 5000, 99.0)]]
    landing, found = f"{tmp_path}/landing", None
    for batch in batches:  # Each run resumes where the one before stopped.
        spark.createDataFrame(batch, schemas.RAW_TRANSACTION).coalesce(1).write.mode("append").parquet(landing)
        found = stream_card_bursts(spark, landing_stream(spark, landing, schemas.RAW_TRANSACTION), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    expected = loop([r for batch in batches for r in batch])
    assert len(expected) > 5 and ("edge", START, START + 4 * GAP, 5, None) in expected
    assert rows_equal(spark_rows(found), expected) is None


def test_one_batch_of_stored_arrivals(spark):
    rows = spark.createDataFrame([("1", START + i * dt.timedelta(minutes=1), 1.0) for i in range(4)],
                                 "CUST_CC_NO string, RECEIVED_AT timestamp, TRANSACTION_VALUE double")
    assert spark_rows(card_bursts(burst_parts(rows))) == [("1", START, START + dt.timedelta(minutes=3), 4, 4.0)]
    assert card_bursts(burst_parts(rows), min_count=5).isEmpty()
    assert card_bursts(burst_parts(rows, dt.timedelta()), dt.timedelta()).isEmpty()
