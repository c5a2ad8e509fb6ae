import datetime as dt

import pytest

from encore.plans import staging
from tests import brute


def sequential_model(raw, changes, as_of=None, all_changes=None):
    """Apply changes one statement at a time, as the database would.

    A batch's load time is the latest request time of all its changes.
    """
    table = {int(r.id): (r.data_content, r.file_name, r.loaded_at) for r in raw.itertuples()}
    hwm = max(table) if table else 0
    batch_at = (changes if all_changes is None else all_changes).groupby("batch_id")["requested_at"].max().to_dict()
    for c in changes.sort_values(["batch_id", "change_id"]).itertuples():
        if as_of is not None and batch_at[c.batch_id] > as_of:
            continue
        op = (c.op or "").strip().lower()
        if op == "insert":
            if c.file_name is not None and len(c.file_name) > 255:
                continue
            hwm += 1
            table[hwm] = (c.data_content, c.file_name, batch_at[c.batch_id])
        elif op in ("update", "delete") and c.target_id == c.target_id and c.target_id is not None:
            t = int(c.target_id)
            if t not in table:
                continue
            if op == "update":
                table[t] = (c.data_content,) + table[t][1:]
            else:
                del table[t]
    return table


def _rows(df):
    return {r.id: (r.data_content, r.file_name, r.loaded_at.replace(tzinfo=None)) for r in df.collect()}


def _norm(model):
    return {k: (v[0], v[1], v[2].tz_convert("UTC").tz_localize(None).to_pydatetime()) for k, v in model.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_apply_changes_equals_sequential_model(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    raw, changes = brute.load(base, "staging_raw"), brute.load(base, "staging_changes")
    got = _rows(staging.staging_apply_changes(spark, base, root=scratch))
    assert got == _norm(sequential_model(raw, changes))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_as_of_replays_only_finished_batches(spark, request, which):
    base = request.getfixturevalue(which)
    raw, changes = brute.load(base, "staging_raw"), brute.load(base, "staging_changes")
    times = sorted(changes.groupby("batch_id")["requested_at"].max())
    before = times[0] - dt.timedelta(seconds=1)
    assert _rows(staging.staging_as_of(spark, base, before.isoformat())) == _norm(sequential_model(raw, changes.iloc[0:0]))
    mid = times[0]
    assert _rows(staging.staging_as_of(spark, base, mid.isoformat())) == _norm(sequential_model(raw, changes, mid))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_single_operations(spark, request, which):
    base = request.getfixturevalue(which)
    raw, changes = brute.load(base, "staging_raw"), brute.load(base, "staging_changes")
    ops_ = changes["op"].fillna("").str.strip().str.lower()

    def only(kind):
        return changes[ops_ == kind]

    got_ins = _rows(staging.staging_insert(spark, base))
    assert got_ins == _norm(sequential_model(raw, only("insert"), all_changes=changes))
    dels = set(only("delete")["target_id"].dropna().astype(int))
    got_del = _rows(staging.staging_delete(spark, base))
    assert set(got_del) == set(int(i) for i in raw["id"]) - dels
    ups = only("update").dropna(subset=["target_id"]).sort_values(["batch_id", "change_id"])
    last = {int(t): c for t, c in zip(ups["target_id"], ups["data_content"])}
    got_up = _rows(staging.staging_update(spark, base))
    for r in raw.itertuples():
        assert got_up[r.id][0] == (last[r.id] if r.id in last else r.data_content)
    assert staging.staging_count(spark, base).first().row_count == len(raw)
    preview = {r.id: r.preview for r in staging.staging_read(spark, base).collect()}
    for r in raw.itertuples():
        assert preview[r.id] == (None if r.data_content is None else r.data_content[:30] + "...")


def test_ids_are_never_reused_across_runs(spark, scratch):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([], "id long, data_content string, file_name string, loaded_at timestamp")
    batch = [(1, 0, "insert", None, "a", "a.json", t0), (2, 0, "insert", None, "b", "b.json", t0),
             (3, 0, "insert", None, "c", "c.json", t0), (4, 0, "update", 1, "A", None, t0),
             (5, 0, "delete", 3, None, None, t0), (6, 0, "insert", None, "x", "x" * 256, t0)]
    schema = ("change_id long, batch_id long, op string, target_id long, data_content string, file_name string, "
              "requested_at timestamp")
    changes = spark.createDataFrame(batch, schema)
    folder, first = staging.apply_and_write(spark, raw, changes, scratch)
    assert sorted(r.id for r in first.collect()) == [1, 2]
    current, hwm = staging.load_current(spark, scratch, raw)
    assert hwm == 3
    folder2, second = staging.apply_and_write(spark, current, changes, scratch, hwm=hwm)
    assert sorted(r.id for r in second.collect()) == [1, 2, 4, 5, 6]
    assert folder2 != folder
    rejected = spark.read.parquet(f"{folder}/rejected").collect()
    assert [(r.change_id, r.reason) for r in rejected] == [(6, "file_name_too_long")]


def test_dense_ids_ignore_partitioning(spark):
    from pyspark.sql import functions as F
    from encore.operators.ids import dense_ids
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(13)
    got = dense_ids(df, [F.col("k")], 10).collect()
    assert sorted((r.k, r.id) for r in got) == [(k, k + 10) for k in range(5000)]


def test_unfinished_snapshot_is_never_read(spark, scratch):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([(1, "a", "a.json", t0)], "id long, data_content string, file_name string, loaded_at timestamp")
    changes = spark.createDataFrame([(1, 0, "insert", None, "b", "b.json", t0)],
                                    "change_id long, batch_id long, op string, target_id long, data_content string, "
                                    "file_name string, requested_at timestamp")
    folder, _ = staging.apply_and_write(spark, raw, changes, scratch)
    # A later run that died after writing its table but before its meta table.
    broken = folder.rsplit("=", 1)[0] + "=" + str(int(folder.rsplit("=", 1)[1]) + 1)
    raw.write.parquet(f"{broken}/table")
    current, hwm = staging.load_current(spark, scratch, raw)
    assert hwm == 2 and sorted(r.id for r in current.collect()) == [1, 2]


def test_as_of_starts_from_a_snapshot_without_later_batches(spark, sf001, scratch):
    changes = spark.read.parquet(f"{sf001}/staging_changes.parquet")
    raw = spark.read.parquet(f"{sf001}/staging_raw.parquet")
    times = sorted((r.at, r.batch_id) for r in changes.groupBy("batch_id").agg({"requested_at": "max"})
                   .toDF("batch_id", "at").collect())
    staging.apply_and_write(spark, raw, changes.filter(changes.batch_id == times[0][1]), scratch)
    for at in (times[0][0] - dt.timedelta(seconds=1), times[0][0], times[-1][0]):
        at = at.replace(tzinfo=dt.timezone.utc).isoformat()
        assert _rows(staging.staging_as_of(spark, sf001, at, root=scratch)) == _rows(staging.staging_as_of(spark, sf001, at))
