"""Declared schemas of the CRM tables.

The first column of each table is its primary key, except that `own_adoption`, `rival_adoption`
and `lead_change` may contain exact duplicate rows, and `enrolment` has no primary key.
Any foreign key may be null or reference a missing row.
"""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "company": _build_schema(company_id=ID, season=INT),
    "place": _build_schema(place_id=ID, name=TEXT, parent_id=ID),
    "app_user": _build_schema(user_id=ID, login=TEXT),
    "crm_stage": _build_schema(stage_id=ID, name=TEXT, outcome=TEXT),
    "category": _build_schema(category_id=ID, name=TEXT, parent_id=ID),
    "product": _build_schema(product_id=ID, name=TEXT, category_id=ID),
    "partner": _build_schema(
        partner_id=ID,
        display_name=TEXT,
        adm_dep=TEXT,
        place_id=ID,
        user_id=ID,
        parent_id=ID,
        school_code=TEXT,
        email=TEXT,
    ),
    "crm_lead": _build_schema(
        lead_id=ID, partner_id=ID, season=INT, stage_id=ID, updated_at=TIME, note=TEXT
    ),
    "own_adoption": _build_schema(
        adoption_id=ID, lead_id=ID, product_id=ID, copies=INT, recorded_at=TIME
    ),
    "rival_adoption": _build_schema(
        rival_id=ID, lead_id=ID, publisher=TEXT, recorded_at=TIME
    ),
    "enrolment": _build_schema(partner_id=ID, region_id=ID, grade=INT, students=INT),
    "lead_change": _build_schema(
        change_id=ID,
        lead_id=ID,
        op=TEXT,
        changed_at=TIME,
        partner_id=ID,
        season=INT,
        stage_id=ID,
    ),
}

# Input tables of the four dashboard reports: everything except the change feed.
REPORT_TABLES = tuple(name for name in SCHEMAS if name != "lead_change")

# Tables of a later extract of the leads and adoptions, which keep only the leading columns.
LATER_TABLES = {
    name: f"{name}_later" for name in ("crm_lead", "own_adoption", "rival_adoption")
}
SCHEMAS |= {
    "crm_lead_later": SCHEMAS["crm_lead"][:5],
    "own_adoption_later": SCHEMAS["own_adoption"][:3],
    "rival_adoption_later": SCHEMAS["rival_adoption"][:2],
}
