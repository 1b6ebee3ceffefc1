"""Naive pure-Python reference implementations of the file jobs, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import io
import json
import math
import re
import zipfile
from collections.abc import Iterator
from datetime import date

STATEMENTS = ("BS", "IS", "CF")


def number(text: str | None) -> float | None:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return (
        float(text)
        if re.fullmatch(pattern, text or "") and math.isfinite(float(text))
        else None
    )


def integer(text: str | None) -> int | None:
    value = number(text)
    is_int32 = value is not None and value.is_integer() and -(2**31) <= value < 2**31
    return int(value) if is_int32 else None


def day(text: str | None) -> date | None:
    text = (text or "").strip(" ")
    if not re.fullmatch(r"[0-9]{4}([0-9]{4}|-[0-9]{2}-[0-9]{2})?", text):
        return None
    try:
        return date.fromisoformat(text + "0101" if len(text) == 4 else text)
    except ValueError:
        return None


def company(cik: str | None) -> str | None:
    cik = (cik or "").strip(" ")
    return str(int(cik)) if re.fullmatch("[0-9]+", cik) else cik or None


def parse_quarter(archive: dict) -> str | None:
    match = re.fullmatch(r"(([0-9]{4})q[1-4])\.zip", archive["file_name"])
    return match[1] if match and 2009 <= int(match[2]) <= 2024 else None


def read_member(
    archive: dict, name: str
) -> tuple[tuple[str, ...], list[list[str]]] | None:
    """Return the header and records of a ZIP member, or None if it is unreadable."""
    try:
        content = zipfile.ZipFile(io.BytesIO(archive["content"])).read(f"{name}.txt")
        text = io.StringIO(content.decode("utf-8-sig"), newline="")
        header, *lines = csv.reader(text, delimiter="\t", strict=True)
    except (zipfile.BadZipFile, KeyError, ValueError, csv.Error):
        return None
    records = [fields for fields in lines if fields]
    if any(len(record) != len(header) for record in records) or not parse_quarter(
        archive
    ):
        return None
    return tuple(column.strip(" ").lower() for column in header), records


def member(archive: dict, name: str, required_columns: str = "") -> list[dict] | None:
    """Return a ZIP member's records as dicts, or None if unreadable or missing required columns."""
    header, records = read_member(archive, name) or (None, [])
    if header is None or not set(required_columns.split()) <= set(header):
        return None
    return [
        dict(zip(header, (field or None for field in record))) for record in records
    ]


def facts(archive: dict, tickers: list[dict]) -> Iterator[tuple]:
    sub = member(archive, "sub", "adsh cik period fy fp")
    num = member(archive, "num", "adsh tag value uom")
    pre = member(archive, "pre", "adsh tag stmt")
    if None in (sub, num, pre, member(archive, "tag")):
        return
    for n in num:
        if None in (n["adsh"], n["tag"], number(n["value"])):
            continue
        pre_rows = [
            p
            for p in pre
            if (p["adsh"], p["tag"]) == (n["adsh"], n["tag"]) and p["stmt"]
        ]
        for stmt in (
            p["stmt"].upper() for p in pre_rows if p["stmt"].upper() in STATEMENTS
        ):
            for s in [s for s in sub if s["adsh"] == n["adsh"]] or [{}]:
                cik = company(s.get("cik"))
                filing = (cik, day(s.get("period")), integer(s.get("fy")), s.get("fp"))
                fact = (n["tag"], number(n["value"]), n["uom"])
                for t in [t for t in tickers if cik and company(t["cik"]) == cik] or [
                    {}
                ]:
                    yield archive["archive_id"], stmt, t.get(
                        "ticker"
                    ) or None, *filing, *fact


def document_rows(archive: dict) -> Iterator[tuple]:
    sub = member(archive, "sub", "adsh cik fy filed name")
    num = member(archive, "num", "adsh tag value uom")
    if None in (sub, num):
        return

    def deduplicate(records):
        return list({tuple(record.values()): record for record in records}.values())

    sub = deduplicate(
        s for s in sub if s["adsh"] and s["cik"] and s["fy"] and s["filed"]
    )
    num = deduplicate(n | {"value": number(n["value"])} for n in num if n["tag"])
    valid_num = [n for n in num if n["value"] is not None and n["value"] >= 0]
    joined = [(s, n) for s in sub for n in valid_num if s["adsh"] == n["adsh"]]
    for s, n in joined:
        company_filings = [row for row, _ in joined if row["cik"] == s["cik"]]
        earliest = min(
            (row["filed"], row["adsh"], row["name"] or "") for row in company_filings
        )
        filing = (
            s["cik"],
            earliest[2] or None,
            day(s["filed"]),
            integer(s["fy"]),
            s["adsh"],
        )
        yield archive["archive_id"], *filing, n["tag"], n["value"], n["uom"]


def parse_fact_line(line: str) -> tuple | None:
    """Parse a CSV line into eight typed fields, or return None if it should be rejected."""
    try:
        fields = [field or None for field in next(csv.reader([line], strict=True))]
    except csv.Error:
        return None
    if len(fields) != 8:
        return None
    parsers = {
        2: lambda text: day(text) if len(text) == 10 else None,
        3: integer,
        6: number,
    }
    for index, parse in parsers.items():
        if fields[index] is not None:
            fields[index] = parse(fields[index])
            if fields[index] is None:
                return None
    return tuple(fields)


def documents(
    json_files: list[dict],
) -> Iterator[tuple[int, str, str | None, list[dict]]]:
    """Yield (file ID, CIK, company name, flattened filings) per document, skipping invalid JSON."""
    for file in json_files:
        try:
            parsed = json.loads(
                file["content"], parse_constant=lambda _: None, parse_int=float
            )
        except ValueError:
            continue
        for cik, record in parsed.items() if isinstance(parsed, dict) else ():
            filings = [filing or {} for filing in (record or {}).get("filings") or []]
            flattened = [
                filing | (filing.get("statement_data") or {}) for filing in filings
            ]
            yield file["file_id"], cik, (record or {}).get("company_name"), flattened
