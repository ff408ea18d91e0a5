from datetime import datetime, timedelta

from moorline.plans.anomalies import unusual_records
from tests.helpers import (
    LARGE_DATA_CONF,
    mooring,
    rows_of,
    settings,
    visit,
    write_export,
)


def make_normal_record(record_id: int) -> dict:
    deployed_at = datetime(2020, 1, 1, 9) + timedelta(days=record_id)
    station = record_id % 20
    return mooring(
        record_id,
        f"Station {station}",
        creationdate=deployed_at + timedelta(hours=5),
        deployment_date=deployed_at,
        acoustic_activation_date=deployed_at - timedelta(days=record_id % 3),
        latitude=None if record_id % 7 == 0 else -34.0 + station + record_id * 1e-6,
        longitude=None if record_id % 7 == 0 else 179.9999 * (-1) ** (record_id // 20),
        **{
            f"hobo_pos_{slot}": str(100_000 + record_id * 10 + slot)
            for slot in range(1, 5)
        },
    )


def test_detects_explains_and_ranks_injected_anomalies(spark, tmp_path):
    anomalies = {
        1: {"deployment_date": datetime(2011, 1, 1), "latitude": 34.0},
        2: {"latitude": -32.1},
        3: {"hobo_pos_4": None},
        4: {"hobo_pos_2": "100041"},
        5: {"hobo_pos_1": "1000511"},
        6: {"longitude": None},
    }
    records = [
        make_normal_record(record_id) | anomalies.get(record_id, {})
        for record_id in range(1, 600)
    ]
    source = write_export(
        tmp_path, visits=[visit(1)], utr_records=records + records[:3]
    )
    actual = unusual_records(spark, source).orderBy("rank").collect()
    assert actual[0].objectid == 1
    assert [row.rank for row in actual] == [1, 2, 3, 4, 5, 6]
    assert {row.objectid: set(row.reasons) for row in actual} == {
        1: {
            "reported: years apart",
            "activated: years the wrong way",
            "offset: over 100 km",
        },
        2: {"offset: over 3 km"},
        3: {"loggers: 3 on 30m"},
        4: {"codes: repeated"},
        5: {"code_lengths: 6 to 7"},
        6: {"position: half given"},
    }


def test_flags_rare_values_rather_than_common_invalid_ones(spark, tmp_path):
    records = [
        make_normal_record(record_id) | {"hobo_pos_4": None}
        for record_id in range(1, 300)
    ] + [make_normal_record(300)]
    result_df = unusual_records(
        spark, write_export(tmp_path, visits=[visit(1)], utr_records=records)
    )
    assert rows_of(result_df.select("objectid", "reasons")) == [
        (300, ["loggers: 4 on 30m"])
    ]


def test_ranking_is_contiguous_and_deterministic(spark, awkward, empty):
    actual = sorted(rows_of(unusual_records(spark, awkward)))
    assert actual and [row[0] for row in actual] == list(range(1, len(actual) + 1))
    assert [row[5] for row in actual] == sorted(
        (row[5] for row in actual), reverse=True
    )
    with settings(spark, LARGE_DATA_CONF):
        assert sorted(rows_of(unusual_records(spark, awkward))) == actual
    assert unusual_records(spark, empty).isEmpty()
