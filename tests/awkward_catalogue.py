"""A small catalogue covering every edge case its schemas allow, with a hot key in each table.

All texts, replies and malformed CSV records are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from twinrank.functions.analysis import ENGLISH_STOP_WORDS
from twinrank.queries.dataset import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")
CAR_IDS = [-5, 0, *range(1, 150), 2**40, 2**40 + 1]
MAKES = ["Avel", "avel ", "D'Arvenne", "Žor\u00a0Vat", "", "The", "A\n\nB", None]
WORDS = (
    "heated heating seats seat sedan Sedan, (2.4L 4cyl) 4cyl the of and COUPÉ coupé turbo "
    'roof rails 四輪 салон 🚗 a|b "quoted" back\\slash generously 𝐀 ﬁn'
).split()
SEPARATORS = [" ", " ", " ", "  ", "\t", "\n", "\u00a0", "\u2003", "\u0085", "-"]
HEADER = "Make,Model, Model Year ,Trim Description,Base MSRP,Doors,Hybrid,Release Date"
UPLOAD_HEADERS = [
    HEADER,
    ",".join(reversed(HEADER.upper().split(","))),
    HEADER + ",make\u00a0",
    'id,Make,"Price, net",TÜREN,,',
    'Make,"Model',
    "",
    None,
    HEADER,
]
CSV_RECORDS = [
    "",
    " ",
    '""',
    ",,,,,,,",
    ",,,,,,,,",
    "Avel,007,+2020,heated seats,1e3,4,TRUE,2020-02-30",
    'Avel,1,2020.0,"sedan, ""turbo""\r\nroof\n\nrails",.5,4D,N,"NA"',
    'NA,"null",99999999999999999999,"\n",NaN, 4,false ,N/A',
    'Žor,-0,-7,"""",Infinity,"2",true',
    'Avel,"x",2021,"turbo\\",5.,2,False,x\\',
    'Avel,2,2019,"never closed sedan',
    'closes it",b',
    'Avel,3,2018,str"ay sedan,1,2,true,x',
    '"Avel"x,4',
    "Avel,5,2017,bare\nbreak,1,2,true,x",
    "sedan",
]
REPLIES = [
    None,
    "",
    "I don't know.",
    "The [Avel] has heated seats. [ AVEL\u00a0] [Nobody]",
    "[[D'Arvenne]] [] [ ] [open",
    "Turbo roof rails.\n[žor\u00a0vat]",
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every catalogue table as Parquet; tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields])
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _EdgeCaseGenerator(random.Random):
    """Generates edge-case values, skewed so that about a third are the same value."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.common = self.sound_vector()

    def sound_vector(self, dims: int = 256) -> list[float]:
        return [self.gauss(0, 1) for _ in range(dims)]

    def vector(self) -> list[float] | None:
        common = self.common
        edge_cases = [
            None,
            [],
            common[:100],
            [*common, 1.0],
            [0.0] * 256,
            [0.0] * 64 + common[64:],
        ]
        edge_cases += [[invalid, *common[1:]] for invalid in (NAN, -INFINITY, None)]
        edge_cases.append([4 * component for component in common])
        return self.choice(
            [common, common, self.choice(edge_cases), *[self.sound_vector()] * 3]
        )

    def text(self, max_words: int) -> str | None:
        words = self.choices(WORDS, k=self.randint(0, max_words))
        random_text = "".join(word + self.choice(SEPARATORS) for word in words)
        return self.choice([None, *["heated seats sedan"] * 3, *[random_text] * 6])

    def moment(self) -> datetime:
        return datetime(2025, 3, 19, tzinfo=UTC) + timedelta(
            hours=13 * self.randint(0, 9)
        )

    def car_id(self) -> int:
        return self.choice(
            [7, self.choice(CAR_IDS), self.choice([*CAR_IDS, *range(900, 990)])]
        )

    def car_id_or_null(self) -> int | None:
        return self.car_id() if self.random() > 0.1 else None

    def ask_id(self) -> int:
        return self.choice([3, self.randint(-2, 50), self.randint(-2, 50)])

    def car(self) -> tuple:
        make_and_model = self.choice(MAKES), self.choice(["", "X", None])
        price = self.choice([None, NAN, INFINITY, -1.0, 0.0, 20000.5, 60000.0])
        year = self.choice([None, 2004, 2018, 2024])
        hybrid = self.choice([None, True, False])
        return (
            *make_and_model,
            year,
            self.text(40),
            price,
            4,
            hybrid,
            None,
            self.vector(),
        )

    def change(self) -> tuple:
        return self.car_id_or_null(), self.moment(), self.random() < 0.25, *self.car()

    def call(self) -> tuple:
        return (
            self.car_id(),
            self.moment(),
            self.choice([self.sound_vector(384), self.vector()]),
        )

    def question(self) -> tuple:
        filters = [
            [None, None, "Avel", ""],
            [None, 2018],
            [None, None, 30000.0, NAN, INFINITY],
        ]
        text = self.choice([self.text(3), self.text(6), "(Turbo) se?dan"])
        return text, self.vector(), *map(self.choice, filters)

    def judgment(self) -> tuple:
        query_id = self.choice([1, self.randint(0, 30)])
        grade = self.choice([None, -1, 0, 1, 2, 3])
        return query_id, self.car_id(), grade, self.moment()

    def csv_files(self, *files: tuple[int, str | None, int]) -> list[tuple]:
        """Generate CSV lines for files specified as ``(file_id, header, n_records)``."""
        return [
            (file_id, 2 * line_index, line)
            for file_id, header, n_records in files
            for line_index, line in enumerate(
                [header, *self.choices(CSV_RECORDS, k=n_records)]
            )
            if line is not None
        ]


def write_edge_case_catalogue(output_dir: Path, seed: int = 7) -> str:
    """Write the edge-case tables and return the output directory."""
    gen = _EdgeCaseGenerator(seed)
    changes = [(change_id, *gen.change()) for change_id in range(90)]
    question_log = [
        (ask_id, gen.moment(), gen.text(3), gen.vector()) for ask_id in range(-2, 45)
    ]
    sources = [
        (gen.ask_id(), gen.randint(-1, 3), gen.car_id_or_null()) for _ in range(150)
    ]
    centroids = [(cell_id, gen.sound_vector()) for cell_id in (*range(10, 22), 2**34)]
    tables = {
        "cars": [(car_id, *gen.car()) for car_id in CAR_IDS],
        "car_changes": changes + gen.choices(changes, k=20),
        "csv_lines": gen.csv_files((2**33, HEADER, 150), (-1, HEADER, 9), (3, None, 9)),
        "upload_lines": gen.csv_files(
            *zip(range(8), UPLOAD_HEADERS, [60, 20, 3, 3, 2, 2, 2, 0])
        ),
        "embedding_calls": [(call_id, *gen.call()) for call_id in range(120)],
        "questions": [
            (query_id, *gen.question()) for query_id in (-1, *range(1, 24), 2**35)
        ],
        "question_log": question_log + [question_log[5]] * 25,
        "ask_sources": sources,
        "reply_log": [
            (reply_id, gen.ask_id(), gen.choice(REPLIES)) for reply_id in range(90)
        ],
        "judgments": [gen.judgment() for _ in range(600)],
        "cell_centers": [(9, gen.common), (-3, gen.common), (4, []), *centroids],
        "stop_words": [(word,) for word in sorted(ENGLISH_STOP_WORDS | {"rails"})],
    }
    return write_tables(output_dir, tables)
