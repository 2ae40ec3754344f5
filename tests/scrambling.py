"""Build a fuzzed copy of the source tables. All edge-case values here are synthetic."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.schemas import SOURCE_SCHEMAS

DATES = [
    "1.3.2024",
    "29.02.2024",
    "31.02.2024",
    "00.00.0000",
    "12.03.2024 ",
    "12.03.2024\n",
]
DATES += ["1.1.1899", "１.1.2024", ""]
NUMBERS = [
    "",
    " ",
    "-",
    ".",
    "1e3",
    "5-",
    "-5",
    "--5",
    "1-2",
    " 7 ",
    "2.5",
    "-2.5",
    ".5",
    "5.",
]
NUMBERS += ["1.2.3", "+4", "7\n", "٣"]
CODES = [
    "",
    " 3101",
    "310",
    "3101 ",
    "%",
    "_101",
    "3113,3114",
    "31/01",
    "é&<x>",
    "3101\r\nx",
    "_x0041_",
]
DATE_KEYS = [
    0,
    -1,
    20240230,
    20240300,
    18991231,
    20240317,
    20240311,
    20240229,
    2**31 - 1,
    -(2**31),
]
EDGE_CASE_VALUES = {
    **dict.fromkeys(["hsdat", "vfdat", "budat", "bldat", "fkdat", "prsdt"], DATES),
    **dict.fromkeys(
        ["menge", "dmbtr", "lbkum", "salk3", "fkimg", "netwr", "wavwr"], NUMBERS
    ),
    **dict.fromkeys(
        ["werks", "bwkey", "warehouse", "entitycode1", "shop_no", "store_code"], CODES
    ),
    **dict.fromkeys(["create_date", "valid_from"], DATE_KEYS),
    **dict.fromkeys(["matnr", "item_number"], ["", "000", "0800000001", "800000001"]),
    **dict.fromkeys(
        ["invoice_quantity", "local_amount", "sales_price"],
        [Decimal(x) for x in ("0", "-1", "0.55", "2.5")],
    ),
    **dict.fromkeys(
        ["shkzg", "xauto", "fksto", "sales_campaign"],
        ["", "H", "h", "X", "x", "N", "Ａ", "\U0001f600"],
    ),
    "lfmon": ["0", "13", "01", "1 ", "3"],
    "lfgja": ["1899", "24", "2025", "2021"],
    "bktxt": ["two\nlines", "tab\there", "ends\r", "\n", '"quoted", with a comma'],
    "traffic_date": [
        datetime(2024, 3, 11, 8),
        datetime(2024, 3, 17, 23, 59, 59, 999999),
        datetime(2024, 3, 12, 7, 59),
    ],
}
NON_NULL_COLUMNS = {"delivery", "is_return", "record_type"}

EDGE_CASE_FILES = {
    "bsim_mark_then_header.txt": ["﻿", " \t ", "MATNR\tBWKEY", "1\t3101"],
    "bsim_mark_too_late.txt": ["", "﻿MATNR", "1"],
    "bsim_bare_mark_too_late.txt": ["﻿", "﻿", "MATNR", "1"],
    "bsim_mark_as_data.txt": ["﻿MATNR", "﻿", "MATNR", "MATNR"],
    "bsim_only_mark.txt": ["﻿ "],
    "_hidden/.deep/MsEg ü+%41:[x].txt": [
        "　WERKS \tMATNR\r",
        "\xa03101 \t a  b \r",
        "\tx\ry",
    ],
    "mara_trailing_tab.txt": ["MATNR\tERSDA", "1\t1.1.2024\t"],
    "mara_two_empty_names.txt": ["MATNR\t\t", "1"],
    "mara_one_empty_name.txt": ["MATNR\t", "1"],
    "mara<&>lower.txt": ["matnr", "1"],
    "mkpf_just_short_enough.TXT": ["BKTXT", "  " + "\U0001f600" * 2000 + "  "],
    "mkpf_just_too_long.txt": ["BKTXT", "é" * 2001],
    "vbrk": ["VBELN", "7"],
    "vbrk.segment-1": ["FKDAT", "1.3.2024"],
    "_notes.txt": ["not an extract"],
}


def scramble_tables(source_dir: Path, target_dir: Path, seed: int = 1) -> str:
    """Copy the tables, injecting duplicate rows and keys, nulls, values from other rows and edge cases."""
    rng = random.Random(seed)
    for name in SOURCE_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name == "extract_lines":
            rows += [
                {
                    "file_path": path,
                    "delivery": 2,
                    "line_no": 10 * index,
                    "line_text": text,
                }
                for path, lines in EDGE_CASE_FILES.items()
                for index, text in enumerate(lines)
            ]
        elif name == "job_parameters":
            edge_case_dates = [
                "2024-2-1",
                "2024-02-30",
                "2024-03-01 ",
                "soon",
                "getdate()",
                "2023-12-01",
            ]
            rows += [
                {"param_field": "$RunDate", "param_type": "", "param_value": value}
                for value in edge_case_dates
            ]
        else:
            rows = [
                _scramble_row(row, rows, rng)
                for row in rows + rng.choices(rows, k=len(rows) // 3)
            ]
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _scramble_row(row: dict, rows: list[dict], rng: random.Random) -> dict:
    scrambled = dict(row)
    for column in row:
        random_value = rng.random()
        if random_value < 0.02 and column not in NON_NULL_COLUMNS:
            scrambled[column] = None
        elif random_value < 0.05:
            scrambled[column] = rng.choice(rows)[column]
        elif random_value < 0.09 and column in EDGE_CASE_VALUES:
            scrambled[column] = rng.choice(EDGE_CASE_VALUES[column])
    return scrambled
