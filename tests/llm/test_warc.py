"""Tests for WARC round trips and locating corruption with the fixity audit. All pages and corruption are synthetic."""

import gzip
import random
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from acreline.llm import fixity
from acreline.llm.fixity import audit_replicas
from acreline.llm.warc import read_warc, split_records, write_warc
from tests.llm.support import (
    PAGE_SCHEMA,
    create_df,
    sorted_rows,
    random_text,
    with_extra_columns,
)

NOON = datetime(2024, 1, 2, 12)


def make_warc_record(page_id: int, body: str = "body") -> bytes:
    header = f"WARC/1.0\r\nWARC-Target-URI: page-{page_id:03}\r\nContent-Length: {len(body)}\r\n"
    return f"{header}\r\n{body}\r\n\r\n".encode()


def store(root: Path, **replicas: dict[str, list[bytes]]) -> dict[str, str]:
    for replica, archives in replicas.items():
        for name, records in archives.items():
            (root / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (root / replica / name).write_bytes(b"".join(records))
    return {replica: str(root / replica) for replica in replicas}


def test_pages_round_trip_through_standard_archives(spark, tmp_path):
    rng = random.Random(10)
    warc_like_body = make_warc_record(1).decode() + "\x00\x1f é😀"
    cases = [
        (n, f"http://site.test/{n}", random_text(rng, 300), f"http://site.test/{n}")
        for n in range(60)
    ]
    cases += [(None, None, None, "about:blank"), (1, "", "", "about:blank")]
    cases += [(2, "a é\r\n", warc_like_body, "a%20%C3%A9%0D%0A")] * 2 + [
        (3, "huge", "x" * (17 << 20), "huge")
    ]
    pages_df = with_extra_columns(
        create_df(spark, PAGE_SCHEMA, [case[:3] for case in cases]),
        "archive",
        "content",
        "id",
    )
    write_warc(pages_df, f"{tmp_path}/new", NOON, archive_bytes=5000)

    records = read_warc(spark, f"{tmp_path}/new").collect()
    resources = [
        (row.target_uri, bytes(row.content).decode())
        for row in records
        if row.record_type == "resource"
    ]
    assert sorted(resources) == sorted((uri, html or "") for _, _, html, uri in cases)
    assert all(row.intact for row in records)
    archives = list((tmp_path / "new").glob("*.warc.gz"))
    assert len(archives) > 8
    for path in archives:
        assert gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        assert (
            sum(row.length for row in records if row.archive == path.name)
            == path.stat().st_size
        )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/new", NOON)


def test_corruption_at_any_byte_leaves_adjacent_records_intact():
    gzip_members = [gzip.compress(make_warc_record(i), mtime=0) for i in range(3)]
    bounds = [
        0,
        len(gzip_members[0]),
        len(gzip_members[0] + gzip_members[1]),
        len(b"".join(gzip_members)),
    ]
    for offset in range(bounds[1], bounds[2]):
        corrupted = bytearray(b"".join(gzip_members))
        corrupted[offset] ^= 0x55
        records = list(split_records(bytes(corrupted)))
        assert [record[:2] for record in records] == list(zip(bounds, bounds[1:]))
        assert records[0].content == records[2].content == b"body"


def test_audit_classifies_corruption_and_compares_only_affected_leaves(
    spark, tmp_path, monkeypatch
):
    records = [make_warc_record(i) for i in range(200)]
    record_size = len(records[0])

    def replace_record(index: int, record: bytes) -> list[bytes]:
        return [*records[:index], record, *records[index + 1 :]]

    corrupt_records = replace_record(7, records[7].replace(b"WARC/1.0", b"WXRC/1.0"))
    baseline = {
        f"{name}.warc": records
        for name in ("same", "rot", "edit", "cut", "gap", "tail", "lost")
    }
    baseline["all.warc"] = corrupt_records
    damaged = {
        **baseline,
        "rot.warc": corrupt_records,
        "edit.warc": replace_record(150, make_warc_record(150, "BODY")),
        "lost.warc": [],
    }
    damaged |= {
        "cut.warc": records[:199],
        "gap.warc": replace_record(198, b""),
        "tail.warc": [*records, make_warc_record(999)],
    }
    replicas = store(tmp_path, first=damaged, second=baseline, third=baseline)

    findings_spy = Mock(wraps=fixity._findings)
    monkeypatch.setattr(fixity, "_findings", findings_spy)
    report = audit_replicas(
        spark, replicas, leaf_bytes=4 * record_size, fan_out=256
    ).collect()
    findings = [
        (row.archive, row.replica, row.finding, row.offset, row.target_uri)
        for row in report
    ]
    assert sorted_rows(finding for finding in findings if "intact" not in finding) == [
        *(
            ("all.warc", replica, "corrupt", 7 * record_size, None)
            for replica in replicas
        ),
        ("cut.warc", "first", "missing", 199 * record_size, "page-199"),
        ("edit.warc", "first", "altered", 150 * record_size, "page-150"),
        ("gap.warc", "first", "altered", 198 * record_size, "page-198"),
        ("gap.warc", "first", "moved", 199 * record_size, "page-199"),
        ("lost.warc", "first", "absent", None, None),
        ("rot.warc", "first", "corrupt", 7 * record_size, "page-007"),
        ("tail.warc", "first", "extra", 200 * record_size, "page-999"),
    ]
    assert len({(row.archive, row.replica) for row in report}) == 3 * len(baseline)
    assert len({row.root for row in report if row.finding == "intact"}) == 1
    assert findings_spy.call_args.args[0].count() <= 6 * 3 * 4


def test_first_of_two_replicas_is_reference_for_record_offsets(spark, tmp_path):
    record_1 = make_warc_record(1)
    record_2 = make_warc_record(2)
    replicas = store(
        tmp_path,
        primary={"a.warc": [record_1, record_2]},
        mirror={"a.warc": [record_1, b"junk", record_2]},
    )
    report_df = audit_replicas(spark, replicas, leaf_bytes=1 << 30).select(
        "replica", "finding", "offset"
    )
    assert sorted_rows(report_df.collect()) == [
        ("mirror", "corrupt", len(record_1)),
        ("primary", "intact", None),
    ]


def test_audit_of_nested_directories_matches_per_record_comparison(spark, tmp_path):
    rng = random.Random(9)
    paths = ["n.warc", "seg1/n.warc", "seg 2/day=3/n.warc"]
    primary = {path: [make_warc_record(i) for i in range(150)] for path in paths}
    mirror = {
        path: [
            make_warc_record(n, rng.choice(["body"] * 20 + ["BODY"]))
            for n in range(150)
        ]
        for path in paths
    }
    expected = [
        (path, "mirror", "altered", i * len(primary_record))
        for path in paths
        for i, (primary_record, mirror_record) in enumerate(
            zip(primary[path], mirror[path])
        )
        if primary_record != mirror_record
    ]
    report_df = audit_replicas(
        spark,
        store(tmp_path, primary=primary, mirror=mirror),
        leaf_bytes=500,
        fan_out=4096,
    )
    findings_df = report_df.filter("finding != 'intact'").select(
        "archive", "replica", "finding", "offset"
    )
    assert sorted_rows(findings_df.collect()) == sorted_rows(expected) and {
        row[0] for row in expected
    } == set(paths)


def test_reads_and_audits_multiple_records_in_one_gzip_member(spark, tmp_path):
    valid_records = [make_warc_record(i) for i in range(3)]
    bad_digest_record = valid_records[1].replace(
        b"Content-", b"WARC-Block-Digest: md5:0\r\nContent-"
    )
    intact, corrupt = (
        [gzip.compress(b"".join(records), mtime=0)]
        for records in (
            valid_records,
            [valid_records[0], bad_digest_record, valid_records[2]],
        )
    )
    replicas = store(
        tmp_path,
        a={"1.warc.gz": intact, "2.warc.gz": intact},
        b={"1.warc.gz": intact, "2.warc.gz": corrupt},
    )
    records = (
        read_warc(spark, replicas["a"])
        .filter("archive = '1.warc.gz'")
        .select("place", "target_uri", "intact")
    )
    assert sorted_rows(records.collect()) == [
        (i, f"page-00{i}", True) for i in range(3)
    ]
    report_df = audit_replicas(spark, replicas, leaf_bytes=1 << 30).filter(
        "finding != 'intact'"
    )
    assert [(row.archive, row.replica, row.finding) for row in report_df.collect()] == [
        ("2.warc.gz", "b", "corrupt")
    ]


def test_empty_input_produces_empty_audit(spark, tmp_path):
    write_warc(create_df(spark, PAGE_SCHEMA, []), f"{tmp_path}/none", NOON)
    assert (
        audit_replicas(
            spark, {"only": f"{tmp_path}/none"}, leaf_bytes=1 << 30
        ).collect()
        == []
    )
