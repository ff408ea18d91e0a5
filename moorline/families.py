"""Column mappings and form cleanup rules for the four instrument families.

All family-specific configuration lives here, so each job needs only one implementation.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moorline.functions.rules import override_on_flag, replace_sentinel
from moorline.functions.text import composite_key, split_token
from moorline.schemas import INPUT_SCHEMAS, LOGGER_SLOTS, SYSTEM_COLUMNS


@dataclass(frozen=True, eq=False)
class InstrumentFamily:
    """Configuration for one instrument type. String values are column names in its record table.

    Attributes:
        repair: Transform that merges free-text follow-up fields into the main columns.
        follow_ups: The follow-up columns, which are not needed once ``repair`` has run.
        variant: Additional deployment key column, after platform type, site and name.
        anchor_date: The date from which the retrieval deadline is calculated.
        equipment: Maps each equipment code column to its equipment type, primary serial first.
        details: Maps output headers to source columns for the published details table. Forms and
            dashboards depend on these exact spellings.
    """

    name: str
    repair: Callable[[DataFrame], DataFrame]
    follow_ups: tuple[str, ...]
    deployment: str
    label: str
    latitude: str
    longitude: str
    deployment_date: str
    anchor_date: str
    equipment: dict[str, str]
    details: dict[str, str]
    service_group: str | None = None
    variant: str | None = None
    activation_date: str | None = None

    @property
    def table(self) -> str:
        return f"{self.name}_records"

    @property
    def schema(self) -> StructType:
        return INPUT_SCHEMAS[self.table]

    @property
    def key_parts(self) -> list[str]:
        """The deployment key columns that come from the record table."""
        return [self.deployment, self.variant] if self.variant else [self.deployment]

    @property
    def state_columns(self) -> list[str]:
        """The columns that describe a deployment after ``repair`` has been applied."""
        excluded_columns = {
            *SYSTEM_COLUMNS,
            "parentglobalid",
            "notes",
            *self.follow_ups,
        }
        family_columns = [
            name for name in self.schema.names if name not in excluded_columns
        ]
        return [
            "unique_id",
            "objectid",
            "editdate",
            "cmp_type",
            "site",
            *family_columns,
        ]


def _coalesce_from(
    fallback_columns: dict[str, str],
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that fills null picklist columns from their free-text fallback columns."""
    return lambda records: records.withColumns(
        {
            column: F.coalesce(column, fallback)
            for column, fallback in fallback_columns.items()
        }
    )


def _normalize_ct_deployment_names(records: DataFrame) -> DataFrame:
    """Rebuild each deployment name from its service group and place, overriding the selected name.

    Crews that select a name often omit the place, in which case it is parsed from that name.
    """
    reported_place = replace_sentinel("ct_place", "tributary", "tributary_shortname")
    resolved_df = records.withColumns(
        {
            "ct_place": F.coalesce(reported_place, split_token("ct_deployment", 1)),
            "ct_service_group": override_on_flag(
                "ct_service_group", "new_ct_service_group", "new_ct_service_group_name"
            ),
        }
    )
    return resolved_df.withColumn(
        "ct_deployment", composite_key("ct_service_group", "ct_place")
    )


# Moorings that carry a string of temperature loggers.
UTR = InstrumentFamily(
    name="utr",
    repair=_coalesce_from(
        {
            "utr_deployment": "gps_name",
            "utr_service_group": "new_utr_service_group_long",
        }
    ),
    follow_ups=("gps_name", "new_utr_service_group_long"),
    deployment="utr_deployment",
    variant="utr_array_type",
    label="station",
    service_group="utr_service_group",
    latitude="latitude",
    longitude="longitude",
    deployment_date="deployment_date",
    activation_date="acoustic_activation_date",
    anchor_date="acoustic_activation_date",
    equipment={
        **dict.fromkeys(LOGGER_SLOTS, "logger"),
        "accoustic_release_code": "release",
    },
    details={
        "utr_deployments": "utr_deployment",
        "deployment_longname": "station",
        "UTR_array_type": "utr_array_type",
        "latitude": "latitude",
        "longitude": "longitude",
        "HOBO_Pos_1": "hobo_pos_1",
        "HOBO_Pos_2": "hobo_pos_2",
        "HOBO_Pos_3": "hobo_pos_3",
        "HOBO_Pos_4": "hobo_pos_4",
        "HOBO_Pos_5": "hobo_pos_5",
        "HOBO_Pos_6": "hobo_pos_6",
        "HOBO_Pos_7": "hobo_pos_7",
        "Accoustic_release_code": "accoustic_release_code",
        "Acoustic_activation_date": "acoustic_activation_date",
        "deployment_date": "deployment_date",
    },
)

# Single loggers on the shore.
GTP = InstrumentFamily(
    name="gtp",
    repair=_coalesce_from(
        {
            "gtp_deployment": "gtp_gps_name",
            "gtp_service_group": "new_gtp_service_group_name",
        }
    ),
    follow_ups=("gtp_gps_name", "new_gtp_service_group_name"),
    deployment="gtp_deployment",
    label="gtp_station",
    service_group="gtp_service_group",
    latitude="gtp_latitude",
    longitude="gtp_longitude",
    deployment_date="gtp_deployment_date",
    anchor_date="gtp_deployment_date",
    equipment={"hobo_sn": "logger"},
    details={
        "gtp_deployments": "gtp_deployment",
        "latitude": "gtp_latitude",
        "longitude": "gtp_longitude",
        "HOBO_SN": "hobo_sn",
        "deployment_date": "gtp_deployment_date",
    },
)

# Current profilers. They have no service groups.
ADCP = InstrumentFamily(
    name="adcp",
    repair=_coalesce_from({"adcp_deployment": "adcp_gps_name"}),
    follow_ups=("adcp_gps_name",),
    deployment="adcp_deployment",
    label="adcp_station",
    latitude="adcp_latitude",
    longitude="adcp_longitude",
    deployment_date="adcp_deployment_date",
    activation_date="adcp_acoustic_activation_date",
    anchor_date="adcp_deployment_date",
    equipment={"adcp_beacon_imei": "beacon", "adcp_acoustic_release_code": "release"},
    details={
        "adcp_deployments": "adcp_deployment",
        "adcp_longname": "adcp_station",
        "ADCP_type": "adcp_type",
        "latitude": "adcp_latitude",
        "longitude": "adcp_longitude",
        "beacon_IMEI": "adcp_beacon_imei",
        "acoustic_release_code": "adcp_acoustic_release_code",
        "acoustic_activation_date": "adcp_acoustic_activation_date",
        "deployment_date": "adcp_deployment_date",
    },
)

# Conductivity and temperature sensors in estuaries.
CT = InstrumentFamily(
    name="ct",
    repair=_normalize_ct_deployment_names,
    follow_ups=(
        "tributary_shortname",
        "new_ct_service_group",
        "new_ct_service_group_name",
    ),
    deployment="ct_deployment",
    label="ct_place",
    service_group="ct_service_group",
    latitude="ct_latitude",
    longitude="ct_longitude",
    deployment_date="ct_deployment_date",
    anchor_date="ct_deployment_date",
    equipment={"ct_serial": "ct_sensor"},
    details={
        "ct_deployments": "ct_deployment",
        "latitude": "ct_latitude",
        "longitude": "ct_longitude",
        "ct_serial": "ct_serial",
        "battery": "ct_battery",
        "deployment_date": "ct_deployment_date",
    },
)

FAMILIES = (UTR, GTP, ADCP, CT)

EQUIPMENT_KINDS = {
    slot: kind for family in FAMILIES for slot, kind in family.equipment.items()
}
