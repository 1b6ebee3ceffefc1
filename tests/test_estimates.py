"""Compare approximate aggregations with exact results and evaluate models on held-out data."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarterbook.learning.industries import predict_industries
from quarterbook.learning.peer_groups import cluster_companies
from quarterbook.learning.statements import LABELS, predict_statements
from quarterbook.learning.tag_matching import suggest_standard_tags
from quarterbook.queries import analysis, models
from quarterbook.sources.inputs import read_tables
from tests import brute_force, samples
from tests.samples import read_rows
from tests.support import assert_rows_equal, create_input_df


@pytest.fixture(params=["large_data_dir", "messy_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_company_counts_are_within_tolerance(spark, folder):
    filings = read_rows(folder, "raw_sub")
    company_by_adsh = {row["adsh"]: brute_force.company(row["cik"]) for row in filings}
    exact = defaultdict(set)
    for row in read_rows(folder, "raw_num"):
        if row["tag"] is not None and (company := company_by_adsh.get(row["adsh"])):
            for quarter in (row["quarter"], "all"):
                exact[row["tag"], quarter].add(company)
    estimates = analysis.approx_companies_per_tag(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for tag, quarter, estimate in estimates:
        assert estimate == pytest.approx(len(exact[tag, quarter]), rel=0.03)


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for row in read_rows(folder, "raw_num"):
        if None not in (
            row["tag"],
            row["uom"],
            value := brute_force.number(row["value"]),
        ):
            groups[row["tag"], row["uom"]].append(value)
    profiles = analysis.approx_value_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in profiles) == sorted(groups)
    for tag, uom, size, *quantiles in profiles:
        values = sorted(groups[tag, uom])
        tolerance = 0.002 * size + 1
        assert size == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.25, 0.5, 0.75, 0.99), quantiles):
            first = bisect.bisect_left(values, value) + 1
            last = bisect.bisect_right(values, value)
            assert (
                first <= last
                and first - tolerance <= probability * size <= last + tolerance
            )


def test_statement_model_on_held_out_filings(spark, data_dir):
    rows = models.predict_statement(spark, data_dir).collect()
    lines = [
        (r["adsh"], r["tag"], r["plabel"], r["stmt"])
        for r in read_rows(data_dir, "raw_pre")
    ]
    assert_rows_equal([row[:4] for row in rows], lines)
    assert {row.predicted_stmt for row in rows} == set(LABELS)
    assert len({(r.tag, r.plabel, r.predicted_stmt) for r in rows}) == len(
        {r[1:3] for r in rows}
    )
    is_correct = [
        row.predicted_stmt == row.stmt.strip().upper()
        for row in rows
        if row.split == "test"
    ]
    assert len(is_correct) > 1000 and np.mean(is_correct) > 0.85
    assert_rows_equal(
        spark.table("statement_model_accuracy"),
        [(len(is_correct), float(np.mean(is_correct)))],
    )


def test_statement_model_does_not_train_on_test_labels(spark):
    train_rows = [("7", "Cash", "BS"), (None, "FeesPaid", " cf")]
    non_train_rows = [("71", "Cash", "EQ")] * 50 + [
        ("7", "RentPaid", "UN"),
        ("7", None, None),
    ]
    rows = [
        dict(zip(("adsh", "tag", "stmt"), line)) for line in train_rows + non_train_rows
    ]
    result = predict_statements(create_input_df(spark, "raw_pre", rows))
    predictions = {
        (row.tag, row.split): row.predicted_stmt for row in result.rows.collect()
    }
    assert predictions.pop((None, "unlabelled")) in ("BS", "CF")
    assert predictions == {
        ("Cash", "train"): "BS",
        ("Cash", "test"): "BS",
        ("FeesPaid", "train"): "CF",
        ("RentPaid", "unlabelled"): "CF",
    }
    assert_rows_equal(result.accuracy, [(50, 0.0)])


def test_industry_model_on_held_out_companies(spark, large_data_dir):
    rows = models.predict_industry(spark, large_data_dir).collect()
    companies = {
        brute_force.company(row["cik"]) for row in read_rows(large_data_dir, "raw_sub")
    }
    assert sorted(row.cik for row in rows) == sorted(companies - {None})
    assert {r.predicted_division for r in rows} <= {
        r.division for r in rows if r.split == "train"
    }
    held_out = [row for row in rows if row.split == "test"]
    accuracy = float(
        np.mean([row.predicted_division == row.division for row in held_out])
    )
    majority_baseline = max(Counter(row.division for row in held_out).values()) / len(
        held_out
    )
    assert len(held_out) > 150 and accuracy > majority_baseline + 0.4
    assert_rows_equal(
        spark.table("industry_model_accuracy"), [(len(held_out), accuracy)]
    )


def test_industry_model_with_empty_or_minimal_training_data(spark):
    filings = [
        {"adsh": "a", "cik": "10", "sic": "1"},
        {"adsh": "b", "cik": "22", "sic": "x"},
    ]
    num = create_input_df(spark, "raw_num", [{"adsh": "a", "tag": "Cash"}])
    untrained_df = predict_industries(
        create_input_df(spark, "raw_sub", filings), num
    ).rows
    assert_rows_equal(
        untrained_df, [("10", "1", "test", None), ("22", None, "unlabelled", None)]
    )
    filings.append({"adsh": "c", "cik": "33", "sic": "5"})
    trained_df = predict_industries(
        create_input_df(spark, "raw_sub", filings), num
    ).rows
    assert {row.predicted_division for row in trained_df.collect()} == {"5"}


def test_peer_clusters_are_compact_and_ignore_duplicates(spark, large_data_dir):
    clustered_df = models.cluster_peer_companies(spark, large_data_dir)
    pdf = clustered_df.toPandas()
    features = pdf[["log_assets", "leverage"]].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert pdf.cik.is_unique and sorted(pdf.cluster.unique()) == list(range(6))
    centroids = np.array(
        [features[pdf.cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.cluster).mean() > 0.98
    assert distances[np.arange(len(pdf)), pdf.cluster].sum() < 0.3 * (features**2).sum()
    num, sub = read_tables(spark, large_data_dir, "raw_num", "raw_sub")
    assert_rows_equal(
        cluster_companies(num.union(num), sub.union(sub).repartition(3)), clustered_df
    )


def test_single_company_forms_one_peer_group(spark):
    liabilities = samples.NUM[0] | {"tag": "Liabilities", "value": "900"}
    num = create_input_df(spark, "raw_num", [*samples.NUM, liabilities])
    clustered_df = cluster_companies(
        num, create_input_df(spark, "raw_sub", samples.SUB)
    )
    assert_rows_equal(clustered_df, [("10", 2.0, 2.0, 0)])


def test_custom_tags_map_to_the_standard_tag_they_extend(spark, data_dir):
    standard_tags = {row["tag"] for row in read_rows(data_dir, "standard_tags")}
    custom_keys = {
        (row["tag"], row["version"]) for row in read_rows(data_dir, "custom_tags")
    }
    suggestions = models.map_custom_tags(spark, data_dir).collect()
    assert sorted(row[:2] for row in suggestions) == sorted(custom_keys)
    assert all(0 < row.score <= 1 for row in suggestions)
    expected = [
        max((tag for tag in standard_tags if tag in row.tag), key=len)
        for row in suggestions
    ]
    assert (
        np.mean([row.standard_tag == tag for row, tag in zip(suggestions, expected)])
        > 0.97
    )


def test_most_common_statement_breaks_tag_similarity_ties(spark):
    def create_tags_df(name: str, *tags: str):
        return create_input_df(
            spark, name, [{"tag": tag, "version": "v"} for tag in tags]
        )

    stmt_by_tag = {"FeesDue": "BS", "FeesPaid": "CF", "OurFees": "cf"}
    lines = [{"tag": tag, "stmt": stmt} for tag, stmt in stmt_by_tag.items()]
    pre = create_input_df(spark, "raw_pre", lines)
    custom_df = create_tags_df("custom_tags", "OurFees", "OurFees", "Zeppelins")
    suggestions_df = suggest_standard_tags(
        custom_df, create_tags_df("standard_tags", "FeesDue", "FeesPaid"), pre
    )
    expected = [("OurFees", "FeesPaid"), ("Zeppelins", None)]
    assert_rows_equal(suggestions_df.select("tag", "standard_tag"), expected)
