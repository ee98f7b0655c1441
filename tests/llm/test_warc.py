import base64
import hashlib
import struct

import zstandard

from tessera.llm import warc


def pages(spark, tmp_path, rows):
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    return str(tmp_path)


def test_pages_come_back_as_responses_and_revisits(spark, tmp_path):
    rows = [(5, "http://a/", "<p>x"), (3, None, "<p>x"), (9, "http://b/ c\n", "é😀\r\n\r\n"), (7, "http://c/", ""), (8, "http://d/", None), (1, "u", "long " * 50_000)]
    rows += [(100 + i, f"http://e/{i}", f"<p>page {i}" + "text " * i) for i in range(200)]
    got = {r.page_id: r for r in warc.archived_pages(spark, pages(spark, tmp_path, rows)).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert got[page_id].payload_bytes == len(payload) and got[page_id].problem is None
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {5: 3, 8: 7}


def test_no_pages(spark, tmp_path):
    assert warc.archived_pages(spark, pages(spark, tmp_path, [])).count() == 0


def archive(*records, dictionary=b""):
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, write_checksum=True)
    head = struct.pack("<II", warc.DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
    return head, [packer.compress(r) for r in records]


def test_one_damaged_record_costs_only_itself():
    records = [warc.record("response", warc.record_id(i), "http://x/", b"payload %d" % i * 99, warc.payload_digest(b"payload %d" % i * 99)) for i in range(5)]
    records[1] = records[1].replace(b"payload 1", b"payload 7", 1)
    records[2] = records[2].replace(b"Content-Length: ", b"Content-Length: 1", 1)
    records[3] = records[3].replace(b"WARC-Date", b"WARC-Dote")
    sample = [b"<html><p>%d some words %d" % (i, i * i) * 20 for i in range(200)]
    head, frames = archive(*records, dictionary=zstandard.train_dictionary(2048, sample).as_bytes())
    found = [r for _, r in warc.read_archive(head + b"".join(frames))]
    assert [r.get("problem") for r in found] == [
        None, "the digest does not match the payload", "the content length does not match the block", "missing warc-date", None]
    broken = bytearray(frames[0])
    broken[len(broken) // 2] ^= 0xFF
    found = [r for _, r in warc.read_archive(head + bytes(broken) + b"junk" + frames[4] + frames[0][:40])]
    assert [r.get("record_id") for r in found if "record_id" in r] == ["<urn:page:4>"]
    assert "the frame is cut off" in [r.get("problem") for r in found]


def test_a_compressed_dictionary_is_unpacked_first():
    dictionary = zstandard.train_dictionary(2048, [b"<html><p>%d some words %d" % (i, i * i) * 20 for i in range(200)]).as_bytes()
    _, frames = archive(warc.record("response", "<a>", "u", b"some words", ""), dictionary=dictionary)
    packed = zstandard.ZstdCompressor().compress(dictionary)
    assert next(warc.read_archive(struct.pack("<II", warc.DICTIONARY_FRAME, len(packed)) + packed + frames[0]))[1]["payload"] == b"some words"
