import random
from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from moorline.operators.schedule import DEFAULT_AS_OF
from moorline.plans.history_sql import SERVICE_INTERVALS
from moorline.plans.risk import late_service_risk
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    mooring,
    rows_of,
    settings,
    visit,
    write_export,
)

OUTCOMES_SQL = f"""
SELECT family, unique_id, service_day,
       CASE WHEN service_day + 180 < DATE '2025-01-01' THEN coalesce(late, true) END AS missed
FROM ({SERVICE_INTERVALS}) WHERE service_day >= DATE '2024-01-01'"""


def make_prompt_and_late_moorings() -> list[dict]:
    rng, records = random.Random(8), []
    for i in range(30):
        name = f"{'Slow' if i % 2 else 'Brisk'} {i}"
        day = datetime(2019, 1, 1 + i)
        while day < DEFAULT_AS_OF:
            records.append(
                mooring(
                    len(records),
                    name,
                    utr_service_group=name,
                    deployment_date=day,
                    editdate=day,
                )
            )
            day += timedelta(days=rng.randrange(-30, 30) + (200 if i % 2 else 155))
    return records


def test_risk_scores_meet_auc_and_calibration_thresholds_on_holdout(spark, large):
    holdout_pdf = (
        late_service_risk(spark, large).toArrow().to_pandas().dropna(subset="missed")
    )
    missed = holdout_pdf.missed.astype(bool)
    ranks = pd.Series(holdout_pdf.risk).rank()
    auc = (ranks[missed].mean() - (missed.sum() + 1) / 2) / (~missed).sum()
    assert len(holdout_pdf) >= 5000
    assert auc >= 0.70
    assert holdout_pdf.risk.mean() == pytest.approx(missed.mean(), abs=0.05)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_every_recent_service_has_expected_label_and_valid_probability(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    scores_df = late_service_risk(spark, source)
    assert_matches_sql(scores_df.drop("risk"), source, OUTCOMES_SQL)
    assert all(0 <= risk <= 1 for (risk,) in rows_of(scores_df.select("risk")))


def test_first_service_is_scored_without_history(spark, tmp_path):
    source = write_export(
        tmp_path,
        visits=[visit(1)],
        utr_records=[mooring(1, deployment_date=datetime(2024, 9, 1))],
    )
    assert rows_of(late_service_risk(spark, source).select("missed", "risk")) == [
        (None, pytest.approx(0.5))
    ]


def test_risk_scores_are_independent_of_future_records_edits_and_partitioning(
    spark, tmp_path, target
):
    records = make_prompt_and_late_moorings()
    cutoff = datetime(2024, 5, 1)
    source = write_export(tmp_path / "all", visits=[visit(1)], utr_records=records)
    scores = rows_of(late_service_risk(spark, source, target).drop("missed"))
    assert min(row[-1] for row in scores if "Slow" in row[1]) > max(
        row[-1] for row in scores if "Brisk" in row[1]
    )

    earlier_records = [
        row | {"editdate": None}
        for row in reversed(records)
        if row["deployment_date"] <= cutoff
    ]
    with settings(spark, LARGE_DATA_CONF):
        rerun_df = late_service_risk(
            spark,
            write_export(
                tmp_path / "cut", visits=[visit(1)], utr_records=earlier_records * 2
            ),
        )
        assert rows_of(rerun_df.drop("missed")) == [
            row for row in scores if row[2] <= cutoff.date()
        ]

    single_mooring_records = [
        row for row in records if row["utr_deployment"] == "Slow 1"
    ]
    subset_source = write_export(
        tmp_path / "little", visits=[visit(1)], utr_records=single_mooring_records
    )
    rescored = rows_of(
        late_service_risk(spark, subset_source, target, reuse_model=True).drop("missed")
    )
    assert rescored and rescored == [row for row in scores if "Slow 1_" in row[1]]


def test_rejects_training_cutoff_that_leaks_into_scoring_period(spark, empty):
    with pytest.raises(ValueError):
        late_service_risk(spark, empty, learn_before=date(2023, 12, 1))
