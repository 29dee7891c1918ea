import hashlib
from collections import Counter

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    get_executed_plan,
)
from tillcast.llm.queries import document_shards
from tillcast.llm.sharding import ShardTable, assign_shards, write_shards
from tillcast.llm.tables import read_table


def test_slots_are_allocated_evenly_or_by_weight():
    slot_counts = Counter(ShardTable.fill(range(300)).owners)
    assert (
        len(slot_counts) == 300
        and max(slot_counts.values()) - min(slot_counts.values()) == 1
    )
    assert Counter(ShardTable.fill([7, 3, 7], 301 + 6).owners) == {3: 103, 7: 204}
    assert ShardTable.fill([2, 0, 1], 101) == ShardTable.fill(range(3), 101)


def reference_slot_table(shards, n_slots):
    preferences = {}
    for shard in shards:
        seed = int(hashlib.sha256(str(shard).encode()).hexdigest(), 16)
        offset, step = seed % n_slots, seed // n_slots % (n_slots - 1) + 1
        preferences[shard] = [
            (offset + n * step) % n_slots for n in reversed(range(n_slots))
        ]
        assert len(set(preferences[shard])) == n_slots
    owners = {}
    for turn in range(n_slots):
        shard = sorted(shards)[turn % len(shards)]
        while preferences[shard][-1] in owners:
            preferences[shard].pop()
        owners[preferences[shard][-1]] = shard
    return tuple(owners[slot] for slot in range(n_slots))


@pytest.mark.parametrize(
    "shards, n_slots", [([4], 2), ([9, 2, 9], 13), (range(40), 1009)]
)
def test_slot_table_matches_reference_maglev_hashing(shards, n_slots):
    assert ShardTable.fill(shards, n_slots).owners == reference_slot_table(
        shards, n_slots
    )


def test_report_maps_each_document_to_its_slot_and_shard(spark, sample_dir):
    owners = reference_slot_table(range(3), 65_537)

    def build_expected_row(doc):
        digest = xxhash.xxh64_digest(
            doc.doc_id.to_bytes(8, "little", signed=True), seed=42
        )
        slot = int.from_bytes(digest, signed=True) % len(owners)
        return doc.doc_id, slot, owners[slot], len(doc.text.encode())

    docs = read_table(spark, sample_dir, "documents").collect()
    assert sorted(document_shards(spark, sample_dir, 3).collect()) == sorted(
        map(build_expected_row, docs)
    )


def test_removing_a_shard_reassigns_few_slots_among_remaining_shards():
    before = ShardTable.fill(range(50))
    after = ShardTable.fill(
        [shard for shard in range(50) if shard != 17], before.n_slots
    )
    n_reassigned = sum(
        old not in (new, 17) for old, new in zip(before.owners, after.owners)
    )
    assert 17 not in after.owners and n_reassigned < 0.01 * before.n_slots


@pytest.mark.parametrize(
    "shards, n_slots", [([], 7), ([1], 9), (range(8), 7), ([1], 2**31 - 1)]
)
def test_rejects_invalid_shard_table_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, n_slots)


def test_assigns_shards_by_slot_without_a_shuffle(spark):
    table = ShardTable.fill(range(8))
    assigned_df = assign_shards(spark.range(0, 640_000, 16).toDF("doc_id"), table)
    rows = assigned_df.collect()
    assert all(row.shard == table.owners[row.slot] for row in rows)
    assert all(
        4700 < size < 5300 for size in Counter(row.shard for row in rows).values()
    )
    assert "Exchange hash" not in get_executed_plan(assigned_df)
    assert_no_python_udfs(assigned_df)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 500_000]),
        (None, "a"),
        (None, "b"),
        (3, "one"),
    ]
    table = ShardTable.fill(range(4), 101)
    docs = documents(spark, rows, "shard", "slot", "other")
    written_rows = write_shards(docs, table, str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert {row.other for row in written_rows} == {"mine"}
    assigned_rows = assign_shards(docs.coalesce(1), table).collect()
    assignments = {(row.doc_id, row.shard) for row in assigned_rows}
    assert {(row.doc_id, row.shard) for row in written_rows} == assignments and len(
        assignments
    ) == 9
    partition_dirs = {path.name for path in (tmp_path / "shards").glob("shard=*")}
    assert partition_dirs == {f"shard={shard}" for _, shard in assignments}
    assert (
        write_shards(documents(spark, []), table, str(tmp_path / "none")).collect()
        == []
    )
