"""The mix keeps every source within a block of its target and every row once."""

from collections import Counter

from shelfline.llm.source_mixing import mix_sources, schedule, whole_weights

SCHEMA = "doc_id long, text string, source string, slot int, block string"  # the last two clash with result names


def test_schedule_stays_within_a_block():
    slots = whole_weights({"a": 5, "b": 3, "c": 1.5, "d": 0.01}, 200)
    assert sum(slots.values()) == 200
    given = Counter()
    for source, block, slot in schedule(slots):
        given[source] += 1
        assert given[source] == block + 1
        assert all(abs(given[s] - n * (slot + 1) / 200) < 1 for s, n in slots.items())


def test_mix_follows_the_weights(spark):
    rows = [(i, "x" * 5_000, "a" if i % 4 else "b", 1, "") for i in range(4_000)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), {"a": 1, "b": 1}).orderBy("slot", "place").collect()
    assert sorted(r.doc_id for r in mixed) == list(range(4_000))
    size = Counter()
    for r in mixed[:1_800]:  # b has a thousand rows; until it ends both sources get the same
        size[r.source] += 5_000
        assert abs(size["a"] - size["b"]) <= 2 * 50_000 + 5_000


def test_odd_rows(spark):
    rows = [(1, None, None, 1, ""), (1, None, None, 1, ""), (None, "", "a", 1, ""), (3, "long " * 100_000, "a", 1, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert sorted((str(r.doc_id), r.source) for r in mix_sources(frame).collect()) == [
        ("1", ""), ("1", ""), ("3", "a"), ("None", "a")]
    assert mix_sources(frame.limit(0)).count() == 0
