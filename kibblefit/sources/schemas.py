"""CSV file layouts and Parquet table schemas."""

from __future__ import annotations

from dataclasses import dataclass

# Cell values that typed loads treat as null.
NULL_TOKENS = ("NA", "N/A", "NaN", "NULL", "null")

# Header names that are SQL keywords or too generic to use as column names.
_COLUMN_RENAMES = {
    "alter": "alter_halter",
    "name": "cereal_name",
    "type": "cereal_type",
}


def column_name(header_name: str) -> str:
    """Map a CSV header name to its table column name."""
    return _COLUMN_RENAMES.get(header_name.lower(), header_name.lower())


@dataclass(frozen=True)
class CsvLayout:
    """The expected schema of a CSV file, as an ordered mapping of header names to column types."""

    cells: dict[str, str]

    @property
    def header(self) -> tuple[str, ...]:
        return tuple(self.cells)

    @property
    def types(self) -> dict[str, str]:
        return {column_name(name): cell_type for name, cell_type in self.cells.items()}


DOG_CSV_LAYOUT = CsvLayout(
    {
        "HALTER_ID": "bigint",
        "ALTER": "string",
        "RASSE1": "string",
        "RASSE1_MISCHLING": "string",
        "RASSE2": "string",
        "RASSE2_MISCHLING": "string",
        "GEBURTSJAHR_HUND": "int",
        "GESCHLECHT_HUND": "string",
        "HUNDEFARBE": "string",
        "BEMERKUNG": "string",
    }
)

CEREAL_CSV_LAYOUT = CsvLayout(
    {
        "name": "string",
        "mfr": "string",
        "type": "string",
        "calories": "int",
        "protein": "int",
        "fat": "int",
        "sodium": "int",
        "fiber": "double",
        "carbo": "double",
        "sugars": "int",
        "potass": "int",
        "vitamins": "int",
        "shelf": "int",
        "weight": "double",
        "cups": "double",
        "rating": "double",
    }
)


def to_ddl(types: dict[str, str]) -> str:
    return ", ".join(f"{name} {column_type}" for name, column_type in types.items())


# The loaded register keeps the birth year as the raw input string.
_DOG_SCHEMA = to_ddl({**DOG_CSV_LAYOUT.types, "geburtsjahr_hund": "string"})
_CEREAL_SCHEMA = to_ddl(CEREAL_CSV_LAYOUT.types)
LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"

TABLE_SCHEMAS = {
    "dog_register": f"entry_id bigint, {_DOG_SCHEMA}",
    "dog_arrivals": f"arrival_id bigint, registered_at timestamp_ntz, sent_at timestamp_ntz, {_DOG_SCHEMA}",
    "age_scores": "score_id bigint, scored_at timestamp_ntz, sent_at timestamp_ntz, "
    "entry_id bigint, model_name string, scores array<double>",
    "cereals": f"cereal_id bigint, {_CEREAL_SCHEMA}",
    "cereal_submissions": f"submission_id bigint, submitted_at timestamp_ntz, sent_at timestamp_ntz, {_CEREAL_SCHEMA}",
    "rating_estimates": "estimate_id bigint, estimated_at timestamp_ntz, sent_at timestamp_ntz, "
    "cereal_id bigint, model_name string, prediction double",
    "dog_csv_lines": LINES_SCHEMA,
    "cereal_csv_lines": LINES_SCHEMA,
}
