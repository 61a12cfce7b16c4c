"""Declared schemas of the crash extracts and the labels the analyses test.

Extracts arrive with lower-case column names. Crash keys are ``bigint``, unit,
person and counter columns ``int``, report times ``timestamp`` and everything
else text. Text is never cleaned on load: sentinels such as ``NA`` and
``UNKNOWN`` stay ordinary values, and each query decides which ones it skips.
"""

from __future__ import annotations

from pyspark.sql import types as T

UNITS = "crash_units"
PERSONS = "crash_persons"
CHARGES = "crash_charges"
DAMAGES = "crash_damages"
ENDORSEMENTS = "crash_endorsements"
RESTRICTIONS = "crash_restrictions"
REPORTS = "crash_reports"
RECORDERS = "crash_recorders"

EXTRACTS = (UNITS, PERSONS, CHARGES, DAMAGES, ENDORSEMENTS, RESTRICTIONS)
ALL_TABLES = EXTRACTS + (REPORTS,)

# The seven per-unit (and per-person) injury counters, in table order.
COUNTERS = (
    "incap_injry_cnt",
    "nonincap_injry_cnt",
    "poss_injry_cnt",
    "non_injry_cnt",
    "unkn_injry_cnt",
    "tot_injry_cnt",
    "death_cnt",
)

_UNIT_TEXT = (
    "unit_desc_id",
    "veh_parked_fl",
    "veh_hnr_fl",
    "veh_lic_state_id",
    "vin",
    "veh_mod_year",
    "veh_color_id",
    "veh_make_id",
    "veh_mod_id",
    "veh_body_styl_id",
    "emer_respndr_fl",
    "ownr_zip",
    "fin_resp_proof_id",
    "fin_resp_type_id",
    "veh_dmag_area_1_id",
    "veh_dmag_scl_1_id",
    "force_dir_1_id",
    "veh_dmag_area_2_id",
    "veh_dmag_scl_2_id",
    "force_dir_2_id",
    "veh_inventoried_fl",
    "veh_transp_name",
    "veh_transp_dest",
    "contrib_factr_1_id",
    "contrib_factr_2_id",
    "contrib_factr_p1_id",
    "veh_trvl_dir_id",
    "first_harm_evt_inv_id",
)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()

UNIT_SCHEMA = _struct(
    [("crash_id", _L), ("unit_nbr", _I)]
    + [(c, _S) for c in _UNIT_TEXT]
    + [(c, _I) for c in COUNTERS]
)

PERSON_SCHEMA = _struct(
    [
        ("crash_id", _L),
        ("unit_nbr", _I),
        ("prsn_nbr", _I),
        ("prsn_type_id", _S),
        ("prsn_injry_sev_id", _S),
        ("prsn_age", _I),
        ("prsn_ethnicity_id", _S),
        ("prsn_gndr_id", _S),
        ("prsn_airbag_id", _S),
    ]
    + [(c, _I) for c in COUNTERS]
    + [("drvr_lic_type_id", _S), ("drvr_lic_state_id", _S), ("drvr_zip", _S)]
)

CHARGE_SCHEMA = _struct(
    [("crash_id", _L), ("unit_nbr", _I), ("prsn_nbr", _I), ("charge", _S), ("citation_nbr", _S)]
)

DAMAGE_SCHEMA = _struct([("crash_id", _L), ("damaged_property", _S)])

ENDORSEMENT_SCHEMA = _struct([("crash_id", _L), ("unit_nbr", _I), ("drvr_lic_endors_id", _S)])

RESTRICTION_SCHEMA = _struct([("crash_id", _L), ("unit_nbr", _I), ("drvr_lic_restric_id", _S)])

REPORT_SCHEMA = _struct(
    [
        ("crash_id", _L),
        ("report_version", _I),
        ("crash_ts", T.TimestampType()),
        ("received_ts", T.TimestampType()),
        ("crash_sev_id", _S),
        ("cnty_nm", _S),
        ("city_nm", _S),
        ("rpt_street_nm", _S),
        ("crash_speed_limit", _I),
        ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()),
        ("narrative", _S),
    ]
)

RECORDER_SCHEMA = _struct(
    [("crash_id", _L), ("unit_nbr", _I), ("speed_change_kmh", _I), ("belt_fastened_fl", _S), ("rollover_fl", _S)]
)

SCHEMAS: dict[str, T.StructType] = {
    UNITS: UNIT_SCHEMA,
    PERSONS: PERSON_SCHEMA,
    CHARGES: CHARGE_SCHEMA,
    DAMAGES: DAMAGE_SCHEMA,
    ENDORSEMENTS: ENDORSEMENT_SCHEMA,
    RESTRICTIONS: RESTRICTION_SCHEMA,
    REPORTS: REPORT_SCHEMA,
    RECORDERS: RECORDER_SCHEMA,
}

UNIT_COLUMNS = tuple(f.name for f in UNIT_SCHEMA.fields)
PERSON_COLUMNS = tuple(f.name for f in PERSON_SCHEMA.fields)
REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)

UNIT_KEY = ("crash_id", "unit_nbr")
PERSON_KEY = ("crash_id", "unit_nbr", "prsn_nbr")
REPORT_KEY = ("crash_id", "report_version")

# Labels the analyses compare as exact text.
GENDER_MALE = "MALE"
GENDER_FEMALE = "FEMALE"
INJURY_KILLED = "KILLED"
NOT_INJURED = "NOT INJURED"
AIRBAG_NOT_DEPLOYED = "NOT DEPLOYED"
HIT_AND_RUN_YES = "Y"
UNLICENSED = "UNLICENSED"
# Licence types that count as a valid driving licence.
VALID_LICENCE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
# Make label that stands for "not available".
MAKE_NOT_AVAILABLE = "NA"
# Body styles left out of the ethnicity ranking; the last one has two spaces.
BODY_STYLE_SENTINELS = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")
# Ethnicities left out of the ethnicity ranking.
ETHNICITY_SENTINELS = ("NA", "UNKNOWN")
# Licence states left out when counting female-free crashes.
LICENCE_STATE_SENTINELS = ("NA", "Unknown", "Other")
# Damage-scale values that never count as severe damage.
DAMAGE_SCALE_SENTINELS = ("NA", "NO DAMAGE", "INVALID VALUE")
# Damage scales must sort above this text to count as severe.
DAMAGE_SCALE_FLOOR = "DAMAGED 4"
DAMAGE_LEVEL_FLOOR = 4
NO_PROPERTY_DAMAGE = "NONE"
INSURED = "PROOF OF LIABILITY INSURANCE"
ALCOHOL = "ALCOHOL"
SPEED = "SPEED"
MOTORCYCLE = "MOTORCYCLE"
PEDESTRIAN = "PEDESTRIAN"
INTERLOCK = "P - IGNITION INTERLOCK"
# Endorsements that allow a driver to carry hazardous materials.
HAZMAT_ENDORSEMENTS = ("H - HAZARDOUS MATERIALS", "X - TANK WITH HAZMAT")
FATAL_SEVERITY = "K - FATAL INJURY"
# Values the data-quality profile counts as sentinels.
PROFILE_SENTINELS = ("NA", "UNKNOWN", "NOT REPORTED", "INVALID VALUE", "Unknown", "Other")
