"""Tests for fuzzy customer name matching, checked against a brute-force pairwise comparison."""

from random import Random

from ledgerlake.operators.names import _explode_blocking_keys, similar_customer_names
from tests.support import collect_by_key, create_dataframe, recorded_plans


def _edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def test_each_similar_pair_is_counted_exactly_once(spark, tiny_slices):
    rng = Random(4)
    # Short names from a small alphabet cover every kind of near match; a third share one name.
    names = [
        "".join(rng.choices("aAb é🙂", k=rng.randrange(6))) for _ in range(200)
    ] + ["aab"] * 100
    rng.shuffle(names)
    normalized = [" ".join(name.replace("A", "a").split()) for name in names]
    expected = {}
    for customer_id, name in enumerate(normalized):
        distances = [
            (other_id, _edit_distance(name, normalized[other_id]))
            for other_id in range(customer_id)
            if name and normalized[other_id]
        ]
        if matches := [match for match in distances if match[1] <= 1]:
            expected[customer_id] = (*matches[0], len(matches))
    assert (
        collect_by_key(
            similar_customer_names(
                create_dataframe(spark, "customers", list(enumerate(names)))
            )
        )
        == expected
    )


def test_blocking_keys_are_generated_and_shuffled_once(spark, tmp_path):
    customers = create_dataframe(spark, "customers", [(1, "acme"), (2, "acmes")])
    with recorded_plans(spark, tmp_path / "events") as plans:
        assert collect_by_key(similar_customer_names(customers)) == {2: (1, 1, 1)}
    (plan,) = [plan for plan in plans if "stem_hash" in plan]
    assert (
        plan.count("explode(sequence") == plan.count("hashpartitioning(stem_hash") == 1
    )


def test_blocking_excludes_customers_without_candidate_matches(spark):
    customers = create_dataframe(
        spark, "customers", list(enumerate(["acme", "acmes", "bolt", "bolt", "crane"]))
    )
    entries = _explode_blocking_keys(customers.toDF("customer_id", "name"))
    assert {entry.customer_id for entry in entries.collect()} == {0, 1, 2, 3}


def test_counts_null_and_duplicate_ids_and_ignores_missing_names(spark):
    with_nulls = [(None, "acme"), (1, "acmes"), (2, "acmex"), (3, None), (4, "  ")]
    with_duplicates = [
        (5, "bolt"),
        (5, "bolt"),
        (6, "bolts"),
        (7, "crane"),
        (7, "crate"),
        (8, "delta"),
    ]
    matches = similar_customer_names(
        create_dataframe(spark, "customers", with_nulls + with_duplicates)
    )
    assert collect_by_key(matches) == {2: (1, 1, 2), 5: (5, 0, 1), 6: (5, 1, 2)}
