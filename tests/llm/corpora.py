"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {"doc_id": pa.int64(), **dict.fromkeys(("text", "lang", "source"), pa.string())}
)
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu ra ri ru sa".split(),
    "bb": "sch ber ung lich ein keit ver ach zö pfü gen ßel dor".split(),
    "cc": "é eau oi que ment çon ille eux ê vè ou ier pé".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row kept score size text_hash row_id salt salts members bucket node queue epoch
    label weight digest matches fate _word _salt mix_position place toxic grade""".split()


def generate_text(seed, num_words: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed) -> str:
    """Apply ``num_edits`` random word insertions, replacements or deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for edit_no in range(num_edits):
        position = rng.randrange(len(words))
        new_words = [f"x{seed}y{edit_no}"]
        delete_count, replacement = rng.choice(
            [(0, new_words), (1, new_words), (1, [])]
        )
        words[position : position + delete_count] = replacement
    return " ".join(words)


def documents(spark, records):
    """Build a documents DataFrame with three partitions from strings or partial row dicts."""
    records = [
        record if isinstance(record, dict) else {"text": record} for record in records
    ]
    records_with_ids = [
        {"doc_id": doc_id} | record for doc_id, record in enumerate(records)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records_with_ids, SCHEMA)
    ).repartition(3, "doc_id")


def table(spark, **columns):
    """Build a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def read_sample_rows(data_dir: str, name: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_doc_id(df) -> dict:
    """Collect a DataFrame's rows into a dict keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


LONG_TEXT = generate_text("long", 250_000)
EDGE_CASE_RECORDS = [
    {"doc_id": 1, "text": None, "lang": None, "source": None},
    {"doc_id": 2, "text": "", "lang": "aa", "source": "a"},
    {"doc_id": 3, "text": " \n\t ", "lang": "aa", "source": ""},
    {"doc_id": 4, "text": LONG_TEXT, "lang": "aa", "source": "a"},
    {"doc_id": 5, "text": generate_text(5, 40, "bb"), "lang": "bb", "source": "b"},
    {"doc_id": 5, "text": generate_text(5, 40, "bb"), "lang": "bb", "source": "b"},
    {"doc_id": 5, "text": generate_text(6, 40, "bb"), "lang": None, "source": None},
    {"doc_id": None, "text": generate_text(7, 40), "lang": "aa", "source": "a"},
    {"doc_id": None, "text": generate_text(8, 40), "lang": "aa", "source": "a"},
    {"doc_id": -(2**63), "text": "12 \x00 \U0001f600 ...", "lang": "aa", "source": "b"},
]


def make_edge_case_documents(spark):
    """Build documents with nulls, empty and huge texts, duplicate rows and IDs, and conflicting columns."""
    extra_columns = [
        f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "with.dot")
    ]
    return documents(spark, EDGE_CASE_RECORDS).selectExpr("*", *extra_columns)
