"""Test data builders. All names, addresses and corrupt files are synthetic."""

import io
import random
from collections.abc import Container, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagelens.layout import DATE_COLUMNS, PETITION_COLUMNS, STANDARD_COLUMNS

EM_SPACE = "\N{EM SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

FILING_SCHEMA = ", ".join(
    f"{name} {'timestamp_ntz' if name in DATE_COLUMNS else 'string'}"
    for name in STANDARD_COLUMNS
)
FILES_SCHEMA = "path string, modified_at timestamp_ntz, content binary"

_DEFAULT_FILING = {
    "case_number": "C-1",
    "case_status": "Certified",
    "received_date": datetime(2025, 1, 6),
    "decision_date": datetime(2025, 1, 13),
    "job_title": "Data Analyst",
    "soc_title": "Statisticians",
    "total_worker_positions": "1",
    "change_employer": "1",
    "employer_name": "Alder Labs",
    "employer_state": "NY",
    "worksite_state": "NY",
    "wage_rate_of_pay_from": "90000",
    "wage_unit_of_pay": "Year",
}


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def column(
    spark: SparkSession, values: Iterable, schema: str = "x string"
) -> DataFrame:
    """Create a single-column DataFrame."""
    return create_df(spark, [(value,) for value in values], schema)


def filings(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one filing per dict of overrides. The default is a New York data job with a change of employer."""
    return create_df(
        spark,
        [
            [(_DEFAULT_FILING | row).get(name) for name in STANDARD_COLUMNS]
            for row in overrides
        ],
        FILING_SCHEMA,
    )


class RawCell(str):
    """A cell's attributes and content as XML, such as ``t="e"><v>#REF!</v>``."""


def workbook(
    rows: Sequence[Sequence | None],
    from_1904: bool = False,
    cut_sheet: bool = False,
    unnumbered: Container[int] = (),
) -> bytes:
    """Build an XLSX file with ``rows`` in its first listed sheet, which is stored as ``sheet2.xml``.

    Strings are written as shared strings and datetimes as date cells. Cells and rows that are None are omitted.
    """
    shared_strings: dict[str, int] = {}
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, str):
            return (
                f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
            )
        if isinstance(value, datetime):
            return f's="1"><v>{(value - epoch) / timedelta(days=1)}</v>'
        return f"><v>{value}</v>"

    def to_cell_ref(col_index: int, row_num: int) -> str:
        return f"{chr(64 + col_index // 26) if col_index >= 26 else ''}{chr(65 + col_index % 26)}{row_num}"

    rows_xml = "".join(
        ("<row>" if row_num in unnumbered else f'<row r="{row_num}">')
        + "".join(
            f'<c r="{to_cell_ref(i, row_num)}" {render_cell(value)}</c>'
            for i, value in enumerate(row)
            if value is not None
        )
        + "</row>"
        for row_num, row in enumerate(rows, start=1)
        if row is not None
    )
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{i}" Type="{rel_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(elements)}</Relationships>'

    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("worksheet", "worksheets/sheet1.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f"""<workbook {xmlns} xmlns:r="{rel_ns}"><workbookPr date1904="{int(from_1904)}"/>
            <sheets><sheet name="Cases" sheetId="2" r:id="r0"/><sheet name="Notes" sheetId="1" r:id="r1"/></sheets>
            </workbook>""",
        "xl/styles.xml": f"""<styleSheet {xmlns}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
            <numFmt numFmtId="165" formatCode="0.00 &quot;days&quot;;[Red]0.00"/></numFmts>
            <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
            </styleSheet>""",
        "xl/sharedStrings.xml": f"<sst {xmlns}>{strings_xml}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {xmlns}><sheetData><row><c><v>7</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {xmlns}><sheetData>{rows_xml}"
        + ("" if cut_sheet else "</sheetData></worksheet>"),
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_cases_workbook(*case_numbers: str) -> bytes:
    """Build a workbook with a single column of case numbers."""
    return workbook([["Case_Number"], *([case] for case in case_numbers)])


_BLANK_VALUES = [None, "", " ", f"\t{EM_SPACE}"]
_COUNT_VALUES = [
    "0",
    "1",
    "1",
    "1",
    "2",
    "+1",
    "-1",
    "01",
    f" 3{NO_BREAK_SPACE}",
    "1.0",
    "0.5",
    "1e0",
    "1e999",
    "1d",
    "Y",
    "1,000",
    "9223372036854775808",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "1\n",
    *_BLANK_VALUES,
]
_STATE_VALUES = [
    "NY",
    "NY",
    "NJ",
    "ct",
    " ny ",
    f"{EM_SPACE}CA",
    "CA",
    "TX",
    "N.Y.",
    "Other",
    *_BLANK_VALUES,
]
_YES_NO_VALUES = ["Yes", "Yes", "No", "yes", "Yes ", "Y", None]
_PERSON_NAMES = [
    "Ames",
    "ames",
    "Zoë",
    'O"Neil, Jr.',
    "back\\slash",
    "two\r\nlines",
    *_BLANK_VALUES,
]
_TIMESTAMPS = [
    *(
        datetime(2024, 9, 30) + timedelta(days=14 * step)
        for step in (0, 1, 2, 4, 9, 10, 20)
    ),
    datetime(2024, 10, 1),
    datetime(2024, 10, 28, 0, 0, 1),
    datetime(2024, 11, 11, 0, 0, 1, 1),
    datetime(2025, 2, 28, 23, 59, 59, 999_999),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 12),
    datetime(2022, 12, 31),
    datetime(2031, 1, 1),
    None,
]
_DATE_STRINGS = [
    "2024-03-21 00:00:00",
    "2024-03-10 02:30:00.5",
    "2023-10-01",
    " 3/1/2024 ",
    "09/30/2024",
    "2/30/2024",
    "2024-02-30",
    "2024-3-21",
    "2024-03-21T00:00:00",
    "2024-03-21 24:00:00",
    "2024-03-21 00:00:00.1234567",
    "1677-12-31",
    "1678-01-01",
    "2261-12-31 23:59:59",
    "2262-01-01",
    "45672",
    "pending",
    *_BLANK_VALUES,
]
_EDGE_CASE_VALUES = {
    "case_number": [
        *["C-0"] * 60,
        *(f"C-{number}" for number in range(120)),
        "c-1",
        " C-1",
        *_BLANK_VALUES,
    ],
    "case_status": [
        "Certified",
        "Certified",
        " certified\n",
        "Denied",
        "Withdrawn",
        "Certified - Withdrawn",
        *_BLANK_VALUES,
    ],
    "visa_class": ["H-1B", "h-1b", "H-1B ", "E-3 Australian", *_BLANK_VALUES],
    "job_title": [
        "Data Analyst",
        "Metadata ANALYST",
        "Business Analyst, Data Science",
        "Applied Modeler",
        "C++ dev (100%)",
        "Modèle appliqué 2 modèle appliqué",
        "Data  Scientist",
        "Engineer",
        " engineer",
        *_BLANK_VALUES,
    ],
    "soc_title": [
        *["Data Scientists"] * 6,
        f" data scientists{NO_BREAK_SPACE}",
        "Data Scientist",
        "Other",
        "Engineers",
        "Engineers\t",
        *["BUSINESS INTELLIGENCE ANALYSTS"] * 3,
        *_BLANK_VALUES,
    ],
    "full_time_position": ["Y", "N", "y", None],
    "employer_name": [
        *["Alder Labs"] * 30,
        "Alder Labs\n",
        "ALDER LABS",
        "Adler Labs",
        "Alder Lab",
        "Other",
        "Größe AG",
        "GRÖSSE AG",
        "研究",
        "究研",
        "\N{GRINNING FACE}x",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}x",
        "A",
        "B",
        *(f"Firm {number}" for number in range(45)),
        *_BLANK_VALUES,
    ],
    "employer_poc_email": [
        *(f"desk{number}@mail.example" for number in range(4)),
        " DESK0@mail.example",
        *["none"] * 40,
        None,
    ],
    "wage_rate_of_pay_from": [
        "$120,000.00",
        "60 - 70",
        "1000",
        "1000.5",
        "50000",
        "50001",
        "60001",
        "250001",
        "0",
        ".5",
        "72000.",
        "+1.2e5",
        f"85{NO_BREAK_SPACE}500",
        "9000000",
        "4000",
        *["95000"] * 12,
        "-500",
        "1e-3",
        "1e999",
        "45d",
        "nan",
        "Infinity",
        "0x1p3",
        "60 to 70",
        "5-\n6",
        *_BLANK_VALUES,
    ],
    "wage_unit_of_pay": [
        *["Year"] * 6,
        "hour",
        " Week",
        "Bi-Weekly",
        "bi_weekly",
        "BiWeekly",
        "Bi Weekly",
        "Month",
        "",
        None,
    ],
    **dict.fromkeys(("total_worker_positions", *PETITION_COLUMNS), _COUNT_VALUES),
    **dict.fromkeys(("employer_state", "worksite_state"), _STATE_VALUES),
    **dict.fromkeys(("h_1b_dependent", "support_h1b"), _YES_NO_VALUES),
}
_EDGE_CASE_SEARCHES = [
    (
        1,
        ["data scientists"],
        ["analyst", None],
        ["NY", "NY", "CA"],
        False,
        ["Employer_Name", "RECEIVED_DATE"],
    ),
    (
        2,
        None,
        None,
        ["TX", None],
        None,
        ["EMPLOYER_POC_LAST_NAME", None, "EMPLOYER_POC_LAST_NAME"],
    ),
    (
        3,
        [" Engineers"],
        ["c++", "(100%", "d.ta"],
        ["CT", "ny"],
        True,
        ["JOB_TITLE", "CASE_NUMBER"],
    ),
    (4, [], [""], ["NJ", ""], False, ["JOB_TITLE"]),
    (5, [], [None], ["NJ"], False, ["EMPLOYER_FAX"]),
    (6, ["Engineers"], ["x"], ["NY"], False, []),
    (7, ["Engineers"], ["x"], None, False, ["JOB_TITLE"]),
    (8, [None], ["engineer"], ["NY"], False, None),
]


def write_edge_case_tables(output_dir: Path, rows: int, seed: int = 7) -> str:
    """Write every table of a data directory as Parquet, with values randomly sampled from the edge cases."""
    rng = random.Random(seed)

    def generate_filings(
        columns: Sequence[str], num_rows: int, typed_dates: bool
    ) -> pa.Table:
        date_pool = (
            (_TIMESTAMPS, pa.timestamp("us"))
            if typed_dates
            else (_DATE_STRINGS, pa.string())
        )
        pools = {
            name: (
                date_pool
                if name in DATE_COLUMNS
                else (_EDGE_CASE_VALUES.get(name, _PERSON_NAMES), pa.string())
            )
            for name in columns
        }
        sampled = pa.table(
            {
                name: pa.array(rng.choices(pool, k=num_rows), dtype)
                for name, (pool, dtype) in pools.items()
            }
        )
        return pa.concat_tables([sampled, sampled.slice(0, num_rows // 10)])

    string_list_type = pa.list_(pa.string())
    search_schema = pa.schema(
        {
            "search_id": pa.int64(),
            "soc_targets": string_list_type,
            "job_title_keywords": string_list_type,
            "target_states": string_list_type,
            "change_employer_only": pa.bool_(),
            "output_columns": string_list_type,
        }
    )
    searches = [
        dict(zip(search_schema.names, search, strict=True))
        for search in _EDGE_CASE_SEARCHES[:rows]
    ]
    empty_files_table = pa.schema(
        {"path": pa.string(), "modified_at": pa.timestamp("us"), "content": pa.binary()}
    ).empty_table()
    prior_columns = [
        name
        for name in STANDARD_COLUMNS
        if name not in ("original_cert_date", "support_h1b")
    ]
    tables = {
        "filings": generate_filings(
            [*STANDARD_COLUMNS, "worksite_city", "wage_rate_of_pay_to"],
            rows,
            typed_dates=True,
        ),
        "filings_next": generate_filings(
            ["soc_code", "worksite_city", *reversed(STANDARD_COLUMNS)],
            rows // 3,
            typed_dates=True,
        ),
        "filings_prior": generate_filings(prior_columns, rows // 2, typed_dates=False),
        "saved_searches": pa.Table.from_pylist(searches, search_schema),
        "workbooks": empty_files_table,
        "workbook_updates": empty_files_table,
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
