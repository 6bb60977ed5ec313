"""DataFrame builders and synthetic text generators for the corpus operator tests."""

import random

from tokenizers import Tokenizer

from cardloom.llm.jobs import PACKING_VOCABULARY
from cardloom.llm.tokenizing import vocabulary_path
from cardloom.sources.tables import create_literal_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = "ba ko mi tu re sa lo vé ni pa dü ge".split()


def documents(spark, rows):
    return create_literal_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def generate_words(seed, n_words):
    """Generate synthetic words. Outputs for different seeds rarely share a word trigram."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 2, 3, 4))))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def local_vocabulary_path(file_name):
    return vocabulary_path(file_name).removeprefix("file://")


def reference_token_ids(texts, file_name=PACKING_VOCABULARY, match_special=False):
    """Return the expected token IDs by encoding each full text directly with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(local_vocabulary_path(file_name))
    tokenizer.encode_special_tokens = not match_special
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def uses_python_worker(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
