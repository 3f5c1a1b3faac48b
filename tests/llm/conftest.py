import pytest
from tokenizers import Tokenizer

from modelkeel.llm.encoding import tokenizer_path
from modelkeel.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, write_tables


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    shared_line_texts = [
        f"{generate_prose(40, seed)}\n {'Shared' if seed % 2 else 'SHARED'} line.\t\n"
        for seed in range(200, 211)
    ]
    benchmark_texts = [
        generate_prose(60, 3),
        "Two, words!",
        "one",
        None,
        "...",
        generate_prose(60, 3),
        "round we go round and " * 2,
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *shared_line_texts],
        benchmark_texts,
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(params=["small_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
