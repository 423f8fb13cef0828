import pytest

from rooftally.operators.joins import BROADCAST_BYTES_CONF
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    documents = make_edge_case_documents()
    labels = [
        row | {"quality": int(i >= len(EDGE_CASE_TEXTS)) if i % 5 else None}
        for i, row in enumerate(documents)
    ]
    # Synthetic pages, some of which mimic WARC record headers and delimiters.
    bodies = [*EDGE_CASE_TEXTS, "one", "one"]
    bodies += [
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\nWARC/",
        "WARC/1.0",
        "\r\n\r",
    ]
    urls = [
        "https://example.org/a?b#c",
        None,
        "",
        "http://example.org/two words\r\nWARC-Type: revisit",
        "päge",
    ]
    pages = [
        {"page_id": 7 - i, "url": urls[i % 5], "html": body}
        for i, body in enumerate(bodies)
    ]
    tables = {
        "documents": documents,
        "labels": labels,
        "pages": pages,
        "benchmark": documents[:20:2],
    }
    return write_corpus(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcasting so that size-aware joins take the large-table code path."""
    spark.conf.set(BROADCAST_BYTES_CONF, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES_CONF)
