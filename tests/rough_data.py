"""Build a dirty copy of a data directory with the nulls, duplicates and malformed values its tables allow."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from graftwatch.model import SCHEMAS

NON_NULL_COLUMNS = {
    "file_id",
    "record_id",
    "record_text",
    "export_dir",
    "file_path",
    "arrived_at",
}
NON_NULL_FACT_COLUMNS = {"field_name", "mandatory", "status"}

# Synthetic edge-case values, keyed by column name.
EDGE_CASE_VALUES = {
    "patient_id": ["", "NA", "0", "00", "0100003", " 100003", "99999", "é"],
    "document_id": ["", "0", "1000004"],
    "container_id": ["", "0", "1000004"],
    "center": ["", "Total", "hd", "a/b=c"],
    "organ": ["", "NA", "Darm", "niere"],
    "recorded_on": [
        "",
        "1.1.20211",
        "31.02.2021",
        " 01.01.2021",
        "01.01.21",
        "01.01.0000",
        "04.11.2018\n",
    ],
    "field_value": [
        "",
        " ",
        "\u00a0",
        "1\n",
        "-0",
        "1,",
        "29021996",
        "1 2 69",
        "1-2/68",
        "31.12.2019\n",
        "１２",
        "😀",
    ],
    "taken_on": ["", "01012021", " 1.1.21 ", "2021-01-01"],
    "entry_code": ["", "03", "3"],
    "mandatory": ["", "ja", "NA"],
    "type_code": ["", "NA", "01", '"'],
    "code": ["", "1", "3"],
    "meaning": ["", "NA", "Total", "keine Angabe", 'a;"b"\nc'],
    "id_sample": ["", "B10000001"],
    "id_parent": ["", "B10000001"],
}
EDGE_CASE_SAMPLE_STATUSES = ["+2", " 2", "2.0", "-0", "002", "2147483648"]
EDGE_CASE_FACT_PATHS = [
    "General.csv",
    "Herz/General_Recipient.txt",
    "x/BacterialComp(E).csv",
    "LabBio/BloodSample.csv",
]
RECORD_CORRUPTIONS = [
    lambda text: text + '"',
    lambda text: '"' + text,
    lambda text: text.replace(";", "\n", 1),
    lambda text: text.replace(";", " ; "),
    lambda text: text + "\r",
    lambda text: "",
    lambda text: text[text.find(";") :],
]


def write_dirty_copy(data_dir: str, output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    for table_name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        rows = [_corrupt_row(table_name, row, rng) for row in table.to_pylist()]
        if table_name != "export_files":
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 20)]
        if table_name == "export_records":
            for row, record_id in zip(
                rows, rng.sample(range(-len(rows), 2 * len(rows)), len(rows))
            ):
                row["record_id"] = record_id
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{table_name}.parquet",
        )


def _corrupt_row(table_name: str, row: dict, rng: random.Random) -> dict:
    if rng.random() > 0.12:
        return row
    column = rng.choice(list(row))
    non_null_columns = (
        NON_NULL_COLUMNS | NON_NULL_FACT_COLUMNS
        if table_name == "form_facts"
        else NON_NULL_COLUMNS
    )
    replacements = EDGE_CASE_VALUES.get(column, [])
    if column == "status" and table_name != "form_facts":
        replacements = EDGE_CASE_SAMPLE_STATUSES
    elif column == "file_path" and table_name == "form_facts":
        replacements = EDGE_CASE_FACT_PATHS
    elif column == "file_id" and table_name != "export_files":
        replacements = [-1, row[column] + 1]
    elif column == "record_text":
        replacements = [corrupt(row[column]) for corrupt in RECORD_CORRUPTIONS]

    if column not in non_null_columns and (not replacements or rng.random() < 0.5):
        return row | {column: None}
    return row | {column: rng.choice(replacements)} if replacements else row
