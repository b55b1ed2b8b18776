"""Reading mail archives and message folders from files. All messages here are made up for the tests."""

from __future__ import annotations

from urllib.parse import unquote

from mailsift.sources import mail_files, mbox
from mailsift.sources.tables import SCHEMAS


def _message(i: int) -> bytes:
    body = b"caf\xe9 line\n" * (i % 7) + b">From the start\n"
    return b"From sender%d@x.test Mon Jan  1 00:00:00 2024\nSubject: s%d\n\n" % (i, i) + body


def _rows(df):
    return sorted((unquote(r["archive"].rsplit("/", 1)[-1]), r["ordinal"], bytes(r["content"])) for r in df.collect())


def test_archives_read_alike_in_one_or_many_splits(spark, tmp_path):
    archives = {"a.mbox": [_message(i) for i in range(400)], "b.mbox": [_message(7)], "c d.mbox": [_message(1), _message(2)]}
    folder = tmp_path / "archives"
    folder.mkdir()
    for name, messages in archives.items():
        (folder / name).write_bytes(b"\n".join(messages))
    (folder / "empty.mbox").write_bytes(b"")
    (folder / "notes.txt").write_bytes(b"From nobody\n\nnot an archive\n")
    want = sorted((name, i, m) for name, messages in archives.items() for i, m in enumerate(messages, 1))

    whole = mail_files.read_mbox_files(spark, str(folder))
    assert _rows(whole) == want
    assert all(r["ingested_at"] is not None for r in whole.collect())
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        for size in (997, 4096):
            spark.conf.set(setting, size)
            assert _rows(mail_files.read_mbox_files(spark, str(folder))) == want
    finally:
        spark.conf.set(setting, before)

    assert [f.name for f in whole.schema] == [c.split()[0] for c in SCHEMAS["mbox_messages"].split(", ")]
    first = mbox.scan_mbox(whole).where("archive like '%b.mbox'").first()
    assert first["filename"] == "eml_0001.eml" and bytes(first["content"]).startswith(b"Subject: s7\n") and not first["failed"]


def test_archive_contents_at_every_split_size(spark, tmp_path):
    contents = [b"a: b\n\nx\n", b"\n", b"\xff\xfe\r\n\n\n", b">From me\n", b"F\nFr\nFrom\n", b"\n\n", b"last\n\n"]
    names = ["b c%20\u00e9.mbox", "a+b.mbox"]
    folder = tmp_path / "archives"
    folder.mkdir()
    for name in names:
        (folder / name).write_bytes(b"".join(b"From x\n" + c + b"\n" for c in contents))
    (folder / "cut.mbox").write_bytes(b"From x\nno empty line at its end\n")
    want = sorted((n, i, f"eml_{i:04d}.eml", c) for n in names for i, c in enumerate(contents, 1))
    want = sorted([*want, ("cut.mbox", 1, "eml_0001.eml", b"no empty line at its end\n")])
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    for size in (5, 7, 8, 11, 16, 10_000):
        spark.conf.set(setting, size)
        try:
            found = mail_files.split_archives(spark, str(folder))
        finally:
            spark.conf.set(setting, before)
        assert sorted((*r[:3], bytes(r[3])) for r in found.collect()) == want


def test_message_folders(spark, tmp_path):
    files = {
        "phishing/a b%20.eml": b"Subject: \xff\n\nbody",
        "phishing/empty.eml": b"",
        "phishing/.hidden": b"x",
        "phishing/_started \u00e9.eml": b"",
        "phishing/Copy.EML": b"Subject: \xff\n\nbody",
        "legit/a b%20.eml": b"y",
        "legit/part-0.eml.gz": b"not compressed",
    }
    for name, content in {**files, "legit/deeper/z.eml": b"z", "other/z.eml": b"z"}.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    found = mail_files.read_corpus_folders(spark, f"file://{tmp_path}").collect()
    assert sorted(tuple(r)[:3] + (bytes(r["content"]),) for r in found) == sorted(
        (name, name.split("/")[1], int(name.startswith("phishing")), content) for name, content in files.items()
    )
    rows = mail_files.read_eml_folder(spark, str(tmp_path / "phishing"), 1)
    assert rows.columns == [c.split()[0] for c in SCHEMAS["corpus_files"].split(", ")]
    assert {r["msg_id"]: r["size_bytes"] for r in rows.collect()} == {n: len(c) for n, c in files.items() if n.startswith("ph")}
    (tmp_path / "none").mkdir()
    assert mail_files.read_eml_folder(spark, str(tmp_path / "none"), 0).count() == 0
