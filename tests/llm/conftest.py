"""Fixtures for small corpora."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyframe.llm.tokens import default_tokenizer_path

# Names that the operators use for their internal and output columns.
COLLIDING_COLUMNS = (
    "label words score keep n_words n_removed text_hash variant starts node component row position ids "
    "first fingerprint host path rule verdict dimension is_query shard leaked_id"
).split()


@pytest.fixture
def with_clashes() -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds string columns whose names collide with the operators' own columns."""
    return lambda df: df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, lit("other")))


@pytest.fixture
def corpus(table, with_clashes) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory that builds a corpus from IDs and texts, always adding the colliding columns."""
    return lambda rows: with_clashes(
        table("doc_id bigint, text string", rows).coalesce(3)
    )


@pytest.fixture(scope="session")
def token_ids() -> Callable[[str | None], list[int]]:
    """Return a function that encodes text to token IDs directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
