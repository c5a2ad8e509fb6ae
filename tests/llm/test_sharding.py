from collections import defaultdict

from encore.llm.sharding import assign_shards


def shards(df):
    found = defaultdict(list)
    for r in df.collect():
        found[r.shard, r.page].append(r.n_bytes)
    return found


def test_shards_fit_and_only_large_ones_split(documents):
    rows = [(i, "x" * (i % 97)) for i in range(3000)]
    found = shards(assign_shards(documents(rows), limit_bytes=2000))
    assert sum(map(len, found.values())) == len(rows)
    sizes = {shard: sum(sizes) for (shard, _), sizes in found.items()}
    assert max(sizes.values()) <= 2000
    for shard in sizes:
        parent = shard[:-1]
        assert sum(n for s, n in sizes.items() if s.startswith(parent)) > 2000
        assert not any(s != shard and s.startswith(shard) for s in sizes)


def test_everything_in_one_shard(documents):
    assert list(shards(assign_shards(documents([(1, "ab"), (2, None), (None, "é")])))) == [("", 0)]


def test_long_text_and_equal_rows(documents):
    found = shards(assign_shards(documents([(1, "y" * 500)] + [(2, "z" * 40)] * 10 + [(3, "")]), limit_bytes=100))
    assert sorted(sum(x) for x in found.values() if sum(x)) == [80] * 5 + [500]


def test_no_documents(documents):
    assert assign_shards(documents([])).count() == 0
