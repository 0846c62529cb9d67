from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from outreach import session
from outreach.models import ConvergenceError, classifier, segments
from outreach.models.propensity import PENALTY, fit_read_effects
from outreach.models.reminder_reading import score_with_saved_model
from outreach.models.volumes import forecast_volumes
from outreach.operators.frames import create_literal_df
from outreach.periods import add_months
from outreach.queries import models
from outreach.queries import rules_sql as rules
from outreach.queries.run import SAMPLE_RUN
from outreach.sources.tables import INBOX, MEMBERS, SENT_LISTS
from tests.support.compare import assert_same_table, rows, run_sql
from tests.support.tables import (
    RUN_DATE,
    SETTINGS,
    document,
    make_dataframe,
    write_tables,
)

TEST_MONTHS = date(2025, 11, 1), date(2026, 4, 15)


def roc_area(scores_pdf):
    positives = scores_pdf.label.sum()
    rank_sum = scores_pdf.score.rank()[scores_pdf.label == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scores_pdf) - positives)
    )


def assert_quality_is_reported(spark, output_dir, scores_pdf):
    metrics = spark.read.parquet(f"{output_dir}/quality").first()
    assert metrics.examples == len(scores_pdf)
    assert metrics.roc_area == pytest.approx(roc_area(scores_pdf), abs=1e-3)
    assert metrics.brier_score == pytest.approx(
        ((scores_pdf.score - scores_pdf.label) ** 2).mean()
    )


@pytest.fixture
def many_kinds_dir(tmp_path):
    documents = [
        document(
            i,
            str(i * i % 97),
            "2026-04-11" if i % 7 < 3 else None,
            doc_name=f"K{i % 2000}",
        )
        for i in range(5000)
    ]
    return write_tables(tmp_path / "tables", inbox=documents)


@pytest.mark.parametrize("tables", ["awkward_dir", "many_kinds_dir"])
def test_read_effects_match_closed_form_ridge_solution(
    spark, request, tables, tmp_path, monkeypatch
):
    data_dir = request.getfixturevalue(tables)
    monkeypatch.setattr(session, "shared_root", lambda spark: str(tmp_path))
    predicate = f"{rules.DIGITAL} AND is_read IN (0, 1) AND id IS NOT NULL"
    sql = f"SELECT id, {rules.KIND} AS kind, is_read FROM {rules.DOCUMENTS} WHERE {predicate}"
    documents_pdf = run_sql(data_dir, sql).to_pandas()
    design_matrix = pd.get_dummies(documents_pdf[["id", "kind"]], dtype=float)
    solution = np.linalg.solve(
        design_matrix.T @ design_matrix + PENALTY * np.eye(design_matrix.shape[1]),
        design_matrix.T @ (documents_pdf.is_read - documents_pdf.is_read.mean()),
    )

    model = fit_read_effects(INBOX.read(spark, data_dir), SETTINGS)

    assert len(list(tmp_path.glob("outreach/*"))) == 2
    recipients = rows(model.recipients)
    effects = {f"id_{key}": index - 1 for key, _, index in recipients}
    effects |= {f"kind_{kind}": effect for kind, effect in rows(model.kinds)}
    assert effects == pytest.approx(
        dict(zip(design_matrix.columns, solution, strict=True)), abs=1e-9
    )
    assert {
        key: n for key, n, _ in recipients
    } == documents_pdf.id.value_counts().to_dict()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segment_clustering_converges_and_is_deterministic(
    spark, request, tables, output
):
    data_dir = request.getfixturevalue(tables)
    features_sql = f"""
    SELECT id AS member_id, {rules.count_if("is_read = 1")} / count(*) AS read_share,
           count(*) / (count(*) + 5) AS volume,
           coalesce(min(days) / (min(days) + 180), 1) AS staleness
    FROM (SELECT *, if(is_read = 1 AND read_at < {rules.RUN_DATE},
                       {rules.RUN_DATE} - read_at::DATE, NULL) AS days FROM {rules.DOCUMENTS})
    WHERE {rules.DIGITAL} AND id IS NOT NULL GROUP BY id"""
    result_df = models.reader_segments(
        spark, data_dir, replace(SAMPLE_RUN, output=output)
    )
    assert_same_table(
        result_df.drop("segment").toArrow(), run_sql(data_dir, features_sql)
    )

    result_pdf = result_df.toPandas()
    points = result_pdf[list(segments.FEATURES)]
    centroids = points.groupby(result_pdf.segment).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4
    assert (distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.99
    assert (
        distances[result_pdf.index, result_pdf.segment].mean()
        <= points.var(ddof=0).sum() / 2
    )
    summary = np.array(rows(spark.read.parquet(f"{output}/segment_summary")))
    assert summary[:, 2:] == pytest.approx(centroids) and summary[:, 1].sum() == len(
        result_pdf
    )

    repartitioned_df = INBOX.read(spark, data_dir).repartition(7)
    rerun_df = segments.assign_segments(
        segments.reading_features(repartitioned_df, SETTINGS, RUN_DATE)
    )
    assert rows(rerun_df) == rows(result_df)


def test_fewer_recipients_than_segments(spark):
    inbox_df = make_dataframe(spark, "inbox", [document(1, "7"), document(2, "8")])
    segments_df = segments.assign_segments(
        segments.reading_features(inbox_df, SETTINGS, RUN_DATE)
    )
    assert rows(segments_df.select("member_id", "segment")) == [("7", 0), ("8", 0)]


@pytest.fixture(scope="module")
def read_model(spark, large_dir, tmp_path_factory):
    """Train the reminder read model and return its directory and scores on the holdout months."""
    model_dir = str(tmp_path_factory.mktemp("read_model"))
    return model_dir, models.reminder_read_model(
        spark, large_dir, replace(SAMPLE_RUN, output=model_dir)
    )


def test_read_model_predicts_holdout_months(spark, large_dir, read_model):
    model_dir, result_df = read_model
    examples_sql = f"""
    SELECT document_id, id AS member_id, (is_read = 1 AND read_at BETWEEN received_at
           AND received_at + INTERVAL 30 DAY) IS TRUE::INT AS label
    FROM {rules.DOCUMENTS} WHERE {rules.REMINDER} AND {rules.NOTIFIED} AND id IS NOT NULL
     AND received_at >= DATE '{TEST_MONTHS[0]}' AND received_at < DATE '{TEST_MONTHS[1]}'"""
    assert_same_table(
        result_df.drop("score").toArrow(), run_sql(large_dir, examples_sql)
    )
    scores_pdf = result_df.toPandas()
    assert scores_pdf.score.between(0, 1).all()
    assert roc_area(scores_pdf) >= 0.62
    assert scores_pdf.score.mean() == pytest.approx(scores_pdf.label.mean(), abs=0.08)
    assert_quality_is_reported(spark, model_dir, scores_pdf)


def test_saved_model_reproduces_scores_without_retraining(spark, large_dir, read_model):
    model_dir, result_df = read_model
    tables = INBOX.read(spark, large_dir), MEMBERS.read(spark, large_dir)
    assert rows(
        score_with_saved_model(*tables, SETTINGS, model_dir, *TEST_MONTHS)
    ) == rows(result_df)


def test_reminder_scores_do_not_leak_future_data(spark, read_model):
    def make_history(key, reminder_read_at, prior_read_at):
        prior_document = document(
            key + 100, str(key), prior_read_at, "2026-01-05", doc_name="NEWS"
        )
        return [
            prior_document,
            document(key, str(key), reminder_read_at, "2026-03-10 08:00"),
        ]

    documents = [
        *make_history(1, None, None),
        *make_history(2, "2026-03-10 09:00", None),
        *make_history(3, "2026-02-01", None),
        *make_history(4, None, "2026-03-10 08:01"),
        *make_history(5, None, "2026-03-09"),
    ]
    tables = make_dataframe(spark, "inbox", documents), make_dataframe(
        spark, "members", []
    )
    scored_rows = rows(
        score_with_saved_model(*tables, SETTINGS, read_model[0], *TEST_MONTHS)
    )
    *scores_without_prior_read, score_with_prior_read = (row[-1] for row in scored_rows)
    assert len(set(scores_without_prior_read)) == 1
    assert score_with_prior_read > scores_without_prior_read[0]


def test_opt_out_model_predicts_holdout_members(spark, large_dir, output):
    labels_sql = f"""
    SELECT DISTINCT id AS member_id, (id IN ({rules.CLEAN_OPT_OUT_IDS}))::INT AS label
    FROM {rules.with_clean_id("members", "member_id")} WHERE id IS NOT NULL"""
    result_df = models.opt_out_risk_model(
        spark, large_dir, replace(SAMPLE_RUN, output=output)
    )
    assert_same_table(result_df.drop("score").toArrow(), run_sql(large_dir, labels_sql))
    scores_pdf = result_df.toPandas()
    assert scores_pdf.score.between(0, 1).all()
    assert roc_area(scores_pdf) >= 0.65
    assert scores_pdf.score.mean() == pytest.approx(scores_pdf.label.mean(), rel=0.2)
    assert_quality_is_reported(spark, output, scores_pdf)


def test_forecast_is_accurate_without_holdout_leakage(spark, large_dir):
    volumes_sql = f"""
    SELECT campaign_month, region, channel, count(DISTINCT id) AS actual
    FROM {rules.SENT} WHERE campaign_month >= DATE '2026-02-01' GROUP BY ALL"""
    result_df = models.send_volume_forecast(spark, large_dir)
    assert_same_table(
        result_df.drop("forecast").toArrow(), run_sql(large_dir, volumes_sql)
    )
    actual, forecast = np.array([row[3:] for row in rows(result_df)]).T
    assert np.abs(actual - forecast).sum() <= 0.12 * actual.sum()

    train_df = SENT_LISTS.read(spark, large_dir).filter(
        F.col("campaign_month") < date(2026, 2, 1)
    )
    train_only_forecast = rows(forecast_volumes(train_df, SETTINGS, date(2026, 1, 1)))
    assert [row[3:] for row in train_only_forecast] == [
        (0, value) for value in forecast
    ]


def test_forecast_trend_is_robust_to_missing_and_truncated_lists(spark):
    sizes = {month: 100 + 2 * month for month in range(12)} | {4: 0, 11: 30}
    history = [
        (add_months(date(2025, 1, 1), month), "Brussels", "ebox", str(member_id))
        for month, size in sizes.items()
        for member_id in range(size)
    ]
    sent_df = create_literal_df(spark, history, SENT_LISTS.schema)
    result = rows(
        forecast_volumes(
            sent_df, SETTINGS.only("Brussels"), date(2025, 12, 1), months=2
        )
    )
    assert [row[-1] for row in result] == pytest.approx([124, 0, 126, 0])


def forecast_next_month(spark, sizes):
    history = [
        (
            add_months(date(2026, 1, 1), month - len(sizes)),
            "Brussels",
            "ebox",
            str(member_id),
        )
        for month, size in enumerate(sizes)
        for member_id in range(size)
    ]
    sent_df = create_literal_df(spark, history, SENT_LISTS.schema)
    return rows(
        forecast_volumes(sent_df, SETTINGS.only("Brussels"), date(2025, 12, 1), 1)
    )[0][-1]


@pytest.mark.parametrize(
    "sizes", [[90] * 16 + [100] * 24, [100, 104, 110]], ids=["long", "short"]
)
def test_forecast_matches_weighted_linear_fit_over_all_months(spark, sizes):
    months = np.arange(-len(sizes), 0)
    _, intercept = np.polyfit(months, sizes, 1, w=np.sqrt(2.0 ** (months / 24)))
    assert forecast_next_month(spark, sizes) == pytest.approx(intercept)
    assert intercept > sizes[-1] + 1


def test_forecast_is_constant_with_one_month_of_history(spark):
    assert forecast_next_month(spark, [70]) == pytest.approx(70)


def test_unconverged_fit_raises_convergence_error(spark, awkward_dir):
    inbox_df = INBOX.read(spark, awkward_dir)
    examples_df = spark.range(200).selectExpr(
        "int(id % 7 < id % 5) label", "array(id % 7D) features"
    )
    with pytest.raises(ConvergenceError):
        classifier.fit(examples_df, width=1, max_steps=1)
    with pytest.raises(ConvergenceError):
        segments.assign_segments(
            segments.reading_features(inbox_df, SETTINGS, RUN_DATE), max_steps=1
        )
    with pytest.raises(ConvergenceError):
        fit_read_effects(inbox_df, SETTINGS, max_steps=1)
