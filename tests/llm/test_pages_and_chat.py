"""Chat formatting, web archives and URL filtering on rows that are made up for the tests."""

import hashlib
import itertools
import os

import pytest

from tripcraft.llm import chat, url_filter, warc


def test_formatted_conversations_read_back_identically(spark):
    parts = ["\\", "###", "</turn>", "\n", r"\h", r"\b", ": ", "#", "</", "turn>", "é", ""]
    texts = ["".join(x) for n in (1, 2, 3) for x in itertools.product(parts, repeat=n)]
    rows = [(i // 9, i % 9, ("user", "assistant", "odd: ### role", None)[i % 4], text, 0) for i, text in enumerate(texts)]
    rows += [(None, None, "user", None, 0), (0, 0, "user", "\\", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    formatted = chat.format_conversations(turns)
    read = {r.conv_id: r.turns for r in formatted.select("conv_id", chat.parsed_conversation(formatted["formatted"]).alias("turns")).collect()}
    source = {}
    for conv, turn, role, text, _ in rows:
        source.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    assert {k: [tuple(t) for t in v] for k, v in read.items()} == {k: [t[1:] for t in sorted(v)] for k, v in source.items()}
    digests = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    for row in formatted.collect():
        spans = [row.formatted[s.start - 1 : s.start - 1 + s.length] for s in row.loss_spans]
        plain = [x.replace(r"\t", "</turn>").replace(r"\h", "###").replace(r"\b", "\\") for x in spans]
        learned = [t[2] for t in sorted(source[row.conv_id]) if t[1] == "assistant"]
        assert plain == learned and digests[row.conv_id].loss_sha256 == hashlib.sha256("".join(learned).encode()).hexdigest()
    assert chat.conversation_digests(chat.format_conversations(turns.where("false"))).count() == 0


def test_archives_survive_records_inside_payloads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "PART_BYTES", 700)
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"  # a made-up record as payload
    pages = [(i, f"http://example.org/{i}", inner * (i % 4) + "x" * i) for i in range(60)]
    pages += [(100, None, None), (101, "a\r\nb", "é" * 200), (102, "u", "é" * 200), (103, "u", "short"), (104, "u", "short"), (105, "u" * 70_000, "after a very long URL"), (None, "u", "é" * 200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table.repartition(2), str(tmp_path / "archives"))
    found = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.archived_pages(spark, str(tmp_path / "archives")).collect()}
    first = {}
    for i, _, html in pages:
        if i is not None and len((html or "").encode()) >= 100:
            first.setdefault(html, i)
    expected = set()
    for i, _, html in pages:
        data, shared = (html or "").encode(), first.get(html, i)
        expected.add((i, "response" if shared == i else "revisit", None if shared == i else shared, len(data), hashlib.sha256(data).hexdigest()))
    assert found == expected
    payloads = {bytes(r.payload) for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert all((html or "").encode() in payloads for _, _, html in pages)
    written = "".join(open(tmp_path / "archives" / f, newline="").read() for f in os.listdir(tmp_path / "archives") if f.endswith(".txt"))
    assert f"WARC-Target-URI: {'u' * 70_000}\r\n" in written
    assert any(f.endswith(".txt") for f in os.listdir(tmp_path / "archives"))


def test_archives_of_other_versions_and_broken_ones(spark, tmp_path):
    record = lambda version, header, body: f"WARC/{version}\r\n{header}WARC-Type: resource\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n"
    texts = [record("1.1", "", "one"), record("1.0", "", "two"), record("1.1", f"WARC-Target-URI: http://{'u' * 3_000_000}\r\n", "three"), record("1.1", "", "four")]
    (tmp_path / "whole").mkdir()
    (tmp_path / "whole/a.warc").write_text("".join(texts), newline="")
    assert sorted(bytes(r.payload) for r in warc.read_archives(spark, str(tmp_path / "whole")).collect()) == [b"four", b"one", b"three", b"two"]
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken/b.warc").write_text(texts[0] + "deliberately corrupted" + texts[1], newline="")
    with pytest.raises(ValueError, match="b.warc has no readable record at byte"):
        warc.read_archives(spark, str(tmp_path / "broken"))


def test_urls_are_parsed_ruled_and_learned(spark):
    cases = {
        None: ("", "", None, None), "no scheme/en": ("", "", None, None),
        "http://Sub.Example.ORG/es/1?q": ("sub.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2#x": ("example.org", "/en/2", "org/", "allow"),
        "http://org": ("org", "", None, None), "x://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"), "https://a.com/de/?": ("a.com", "/de/", "com/de/", "block"),
        "http://casino-spam.example.net/en/5": ("casino-spam.example.net", "/en/5", None, "block"),
        "http://weather-station.example.net/en/5": ("weather-station.example.net", "/en/5", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    assert url_filter.filter_urls(pages.where("false")).count() == 0


def test_names_that_the_labelled_table_lacks_are_judged_by_their_words(spark):
    # site names made up for this test
    unwanted = "gambling-den escort-girls phishing-kit hentai-fans roulette-777 all-slots casino-royal spam-king malware-kit porn-hut".split()
    harmless = "public-library opera-house newspaper cooking-blog quilting marathon dinosaurs rainbow-school velvet-sofa kindergarten".split()
    table = {r.url for r in url_filter.labelled_urls(spark).collect()}
    assert not any(name in url for name in unwanted + harmless if "-" in name for url in table)
    urls = [(name in unwanted, f"https://{prefix}{name}.example.net/{path}") for name in unwanted + harmless for prefix in ("", "www.") for path in ("en/4711", "about.html")]
    pages = spark.createDataFrame([(i, url) for i, (_, url) in enumerate(urls)], "page_id long, url string")
    blocked = {r.page_id: r.verdict == "block" for r in url_filter.filter_urls(pages).collect()}
    right = lambda kind: [blocked[i] == kind for i, (is_unwanted, _) in enumerate(urls) if is_unwanted == kind]
    assert sum(right(True)) >= 0.9 * len(right(True)) and sum(right(False)) >= 0.9 * len(right(False)), [u for i, (k, u) in enumerate(urls) if blocked[i] != k]
