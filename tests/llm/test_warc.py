import hashlib

from pyspark.sql import functions as F

from creditmesh.llm.warc import read_warc_chunks, read_warc_records, write_warc
from creditmesh.sources.stages import run_folder


def test_round_trip_with_segments_and_revisits(spark):
    bodies = {1: None, 2: "", 3: "x\r\n\r\ny", 4: "é\n" * 900, 5: "é\n" * 900, 6: "WARC/1.1\r\n\r\n" * 300, 7: "short", 8: "short", 9: "a" * 1000}
    df = spark.createDataFrame([(k, f"http://h/{k}\r\n", v) for k, v in bodies.items()], "id long, url string, html string")
    path = run_folder(spark)
    write_warc(df, path, "id", "url", "html", "2026-01-01T00:00:00Z", chunk=500)
    got = {int(r.record_id[12:-1]): r for r in read_warc_records(spark, path).collect()}
    assert set(got) == set(bodies)
    for k, body in bodies.items():
        data = (body or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(data), hashlib.sha1(data).hexdigest()), k
        assert got[k].record_type == ("revisit" if k == 4 else "response")
    assert got[4].refers_to == "<urn:record:5>"
    chunks = read_warc_chunks(spark, path).where(F.col("record_id") == "<urn:record:6>").orderBy("chunk_no").collect()
    assert b"".join(bytes(c.chunk) for c in chunks) == bodies[6].encode() and len(chunks) == 8
