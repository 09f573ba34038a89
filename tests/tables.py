"""Helpers for building CRM test tables. All names, logins, addresses and notes are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from aulastat.sources import LATER_TABLES, SCHEMAS

SEASON = 2026

# Synthetic strings designed to exercise edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  padded  ",
    'a, "quoted" word',
    '"',
    '""',
    '"starts and ends"',
    "back\\slash\\",
    '\\"',
    "two\nlines\n",
    "carriage\rreturn",
    "both\r\nkinds\r\n",
    "\n\n",
    "tab\there",
    "#not a comment",
    "null",
    "nul\0byte",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked",
    "Ñandú 📚",
    "long " * 6000,
]


def season_timestamp(days: float) -> datetime:
    """Return the UTC timestamp `days` days after January 1 of the current season's year."""
    return datetime(SEASON, 1, 1, tzinfo=UTC) + timedelta(days=days)


def create_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table, filling omitted trailing columns with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame with size statistics available to Spark."""
    return spark.createDataFrame(create_arrow_table(StructType.fromDDL(schema), rows))


def append_table_file(folder: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_folder = folder / f"{table_name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_folder.iterdir()))
    pq.write_table(
        create_arrow_table(SCHEMAS[table_name], rows),
        table_folder / f"part-{part_number:03d}.parquet",
    )


def write_tables(folder: Path, **tables: list[tuple]) -> Path:
    """Write all CRM tables. Omitted tables are empty, except `company`, which gets one row."""
    tables = {"company": [(1, SEASON)], **tables}
    for name in SCHEMAS:
        append_table_file(folder, name, tables.get(name, []))
    return folder


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small random tables with nulls, dangling keys, cycles, ties, duplicates and skew."""
    rng = _RandomDataGenerator(seed)
    tables = _generate_lookup_tables(rng)
    tables["partner"] = _generate_partners(rng, tables)
    partner_ids = _get_ids(tables["partner"])
    stage_ids = _get_ids(tables["crm_stage"])

    def generate_lead_values() -> tuple:
        return rng.link(partner_ids, hot=True), rng.season(), rng.link(stage_ids)

    lead_ids = rng.ids(700)
    tables["crm_lead"] = [
        (
            lead_id,
            *generate_lead_values(),
            rng.or_null(rng.time()),
            rng.choice(EDGE_CASE_STRINGS),
        )
        for lead_id in lead_ids
    ]
    tables["crm_lead"][0] = (lead_ids[0], partner_ids[0], SEASON, 4)
    product_ids = _get_ids(tables["product"])
    place_ids = _get_ids(tables["place"])
    tables["own_adoption"] = rng.redelivered(
        (adoption_id, rng.link(lead_ids, hot=True), rng.link(product_ids, hot=True))
        + (rng.or_null(rng.randint(-3, 40)), rng.or_null(rng.time()))
        for adoption_id in rng.ids(1300)
    )
    publishers = ["Ñu Libros", " ñu libros ", "ÑU LIBROS", "Otra", "", "  ", None]
    tables["rival_adoption"] = rng.redelivered(
        (
            adoption_id,
            rng.link(lead_ids, hot=True),
            rng.choice(publishers),
            rng.or_null(rng.time()),
        )
        for adoption_id in rng.ids(450)
    )
    tables["enrolment"] = rng.redelivered(
        (
            rng.link(partner_ids, hot=True),
            rng.link(place_ids[:8]),
            rng.or_null(rng.randint(0, 5)),
        )
        + (rng.choice([None, None, -1, 0, 9999, 2**31 - 1, *range(20, 32)]),)
        for _ in range(220)
    )
    changed_ids = [*lead_ids[:160], *range(-20, 0)]
    tables["lead_change"] = rng.redelivered(
        (
            change_id,
            rng.skewed(changed_ids),
            op,
            rng.time(),
            *(() if op == "delete" else generate_lead_values()),
        )
        for change_id in rng.ids(900)
        for op in rng.choices(["insert", "update", "delete", "DELETE"], [3, 12, 2, 1])
    )
    for name, later_name in LATER_TABLES.items():
        rows = [*dict.fromkeys(tables[name]), *((-n, None) for n in range(1, 9))]
        updated_rows = [
            (row[0], *rng.choice([row] * 9 + [rng.choice(rows)])[1:]) for row in rows
        ]
        tables[later_name] = rng.sample(updated_rows, len(rows) * 9 // 10)
    return tables


def generate_boundary_value_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case tables with extreme timestamps and IDs and counts at their type limits."""
    rng = _RandomDataGenerator(seed)
    tables = generate_edge_case_tables(seed)
    first_ids = {
        row[0] for name in tables.keys() - {"crm_stage"} for row in tables[name][:2]
    }
    ids_to_remap = sorted(first_ids - {None, *_get_ids(tables["crm_stage"])})
    boundary_ids = (
        value
        for offset in range(len(ids_to_remap))
        for value in (2**63 - 1 - offset, offset - 2**63)
    )
    id_mapping = dict(zip(rng.sample(ids_to_remap, len(ids_to_remap)), boundary_ids))

    # Cache the mapping so that redelivered rows remain exact duplicates.
    @cache
    def remap_value(column: StructField, value):
        if isinstance(column.dataType, LongType):
            return id_mapping.get(value, value)
        if isinstance(value, datetime) and rng.random() < 0.03:
            return value + timedelta(days=rng.choice([-60_000, -20_454, 30_000]))
        if column.name in ("copies", "grade", "students") and rng.random() < 0.1:
            return rng.choice([2**31 - 1, -(2**31)])
        # Lowercasing "DELETE" produces delete events that still carry the lead's values.
        return value.lower() if column.name == "op" else value

    return {
        name: [tuple(map(remap_value, SCHEMAS[name], row)) for row in rows]
        for name, rows in tables.items()
    }


class _RandomDataGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        base_ids = self.sample(range(1, 3 * count), count)
        return [base_id + self.choice([0, 0, 2**40]) for base_id in base_ids]

    def or_null(self, value):
        return None if self.random() < 0.1 else value

    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def link(self, ids: list[int], hot: bool = False) -> int | None:
        if self.random() < 0.1:
            return self.choice([None, None, -99, -98])
        return self.skewed(ids) if hot else self.choice(ids)

    def season(self) -> int | None:
        recent_seasons = [*range(SEASON - 5, SEASON + 1), SEASON - 1, SEASON, SEASON]
        return self.choice(
            [None, 0, 26, SEASON + 1, 2**31 - 1, -(2**31), *recent_seasons * 5]
        )

    def time(self) -> datetime:
        return season_timestamp(self.randint(-150, 60)) + timedelta(
            microseconds=self.choice([-1, 0, 0, 0, 1])
        )

    def redelivered(self, rows) -> list[tuple]:
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 8)
        self.shuffle(rows)
        return rows


def _get_ids(rows: list[tuple]) -> list[int]:
    return [row[0] for row in rows]


def _generate_lookup_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    regions = [(1, "Norte"), (2, "Sur"), (3, "Sur"), (4, None), (5, "SUR", -99)]
    cities = [(10 + n, f"Ciudad {n}", 1 + n % 5) for n in range(5)]
    communes = [(20 + n, rng.or_null(f"Comuna {n}"), 10 + n % 5) for n in range(20)]
    edge_case_places = [(50, "Barrio", 20), (51, "Ida", 52), (52, "Vuelta", 51)]
    edge_case_places += [(53, "Sola", 53), (54, "Cola", 51)]
    names = ["Matemática", "Matemática", "Matema\N{COMBINING ACUTE ACCENT}tica"]
    names += ["Lenguaje", "Lenguaje ", "Ciencias"]
    names += [
        "Ciencias del mar",
        "ciencias",
        "Reader's Corner",
        "Aula 100% digital",
        "Aula 1000",
    ]
    names += ["Física", "Química", "", None, None, "Ａ", "📚"]
    category_ids = list(range(1, len(names) + 1))
    logins = [
        "a.b@x.example",
        "a.b@y.example",
        "a.b.c@x.example",
        "a@x.example",
        "a.b",
        "",
        None,
    ]
    outcomes = {1: None, 3: None, 4: None, 5: "WON", 6: "won", 7: "lost", 15: None}
    return {
        "place": regions + cities + communes + edge_case_places,
        "app_user": list(enumerate(logins, 1)),
        "crm_stage": [
            (stage, f"Stage {stage}", outcome) for stage, outcome in outcomes.items()
        ],
        "category": [
            (category_id, name, rng.link(category_ids))
            for category_id, name in zip(category_ids, names)
        ],
        "product": [
            (product_id, rng.or_null(f"Libro {product_id}"), category_id)
            for product_id, category_id in zip(
                rng.ids(40), [*category_ids, *category_ids, None, -99]
            )
        ],
    }


def _generate_partners(
    rng: _RandomDataGenerator, tables: dict[str, list[tuple]]
) -> list[tuple]:
    partner_ids = rng.ids(70)
    names = [
        "Escuela Rural",
        *EDGE_CASE_STRINGS[:-1],
        *(f"Liceo {n}" for n in range(40)),
    ]
    match_keys = [
        None,
        "",
        "  ",
        *(text for n in range(90) for text in (f"k{n}", f" K{n} ")),
    ]
    return [
        (
            partner_id,
            rng.skewed(names),
            rng.choice([None, "public", "public", "Public ", "private"]),
            rng.link(_get_ids(tables["place"])),
            rng.link(_get_ids(tables["app_user"]), hot=True),
            rng.link(partner_ids, hot=True),
            rng.choice(match_keys),
            rng.skewed(["shared@school.example", *match_keys]),
        )
        for partner_id in partner_ids
    ]
