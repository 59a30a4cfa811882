"""Tests for prefiltering rows before a join."""

from tests.support import collect_sorted_values
from tillstar.operators.sieve import filter_possible_matches


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, NULL, 'a') AS label")
    candidate_ids = collect_sorted_values(
        filter_possible_matches(df, df.filter("id % 10 = 0"), ["id", "label"]), "id"
    )
    assert (
        set(range(0, 20_000, 10)) <= set(candidate_ids) and len(candidate_ids) < 2_020
    )
