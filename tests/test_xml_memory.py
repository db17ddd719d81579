"""XML parsing must hold only a few documents as Python objects, regardless of batch size."""

import tracemalloc
from unittest.mock import Mock

import pyarrow as pa

from wiredesk.functions import xml
from wiredesk.functions.xml_reader import First


def test_large_batch_is_parsed_with_bounded_memory(spark, monkeypatch):
    monkeypatch.setattr(xml.F, "arrow_udf", mock_arrow_udf := Mock())
    xml.read_fields("body", text=First("a"))
    parse_batch = mock_arrow_udf.call_args.args[0]
    texts = [f"{i:05000}" if i % 7 else None for i in range(4000)]
    documents = pa.array([text and f"<a>{text}</a>".encode() for text in texts])
    assert len(parse_batch(documents[:0])) == 0

    tracemalloc.start()
    try:
        fields = parse_batch(documents)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert fields.to_pylist() == [text and {"text": text} for text in texts]
    assert peak_bytes < documents.nbytes / 4


def test_releases_unused_arrow_memory(spark, monkeypatch):
    monkeypatch.setattr(xml.F, "arrow_udf", mock_arrow_udf := Mock())
    monkeypatch.setattr(pa, "default_memory_pool", mock_pool := Mock())
    xml.root_name("body")
    assert mock_arrow_udf.call_args.args[0](pa.array([b"<a/>"])).to_pylist() == ["a"]
    mock_pool().release_unused.assert_called_once()
