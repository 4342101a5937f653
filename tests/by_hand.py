"""Brute-force Python reference implementations of the queries that cannot be expressed in SQL."""

import csv
import io
import re
from collections import Counter
from datetime import datetime
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from rollcall import schemas
from rollcall.functions.text import NULL_PLACEHOLDERS
from tests.support import get_expected_rows, run_reference_sql, read_table, write_tables

SHEETS_BY_KIND = {sheet.kind: sheet for sheet in schemas.SHEETS}


class ParsedFile(NamedTuple):
    encoding: str
    status: str
    missing_headers: str | None
    accepted: list[dict]
    rejected: int


def parse_file(file: dict, alias_suffix: str = "") -> ParsedFile:
    sheet = SHEETS_BY_KIND[file["file_kind"]]
    try:
        encoding, text = "utf-8", file["file_bytes"].decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "cp1252", file["file_bytes"].decode("cp1252")
    if sheet.has_preamble:
        text = re.sub(r"\A[\r\n]*[^\r\n]*", "", text)
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    header, data = [name.strip() for name in records[0]] if records else [], records[1:]
    for canonical in set(sheet.required) - set(header):
        header = [
            canonical if name == canonical + alias_suffix else name for name in header
        ]
    missing = ",".join(sorted(set(sheet.required) - set(header)))
    if missing:
        status = "missing_columns" if header else "empty"
        return ParsedFile(encoding, status, missing, [], len(data))
    rows = [dict(zip(header, record)) for record in data if len(record) <= len(header)]
    accepted = [
        dict(zip(sheet.columns, map(record.get, sheet.headers))) for record in rows
    ]
    return ParsedFile(encoding, "ok", None, accepted, len(data) - len(accepted))


def parse_delivered_files(folder: str) -> list[tuple[dict, ParsedFile]]:
    return [
        (file, parse_file(file))
        for file in read_table(folder, schemas.DELIVERIES_TABLE)
    ]


def read_delivered_records(folder: str, sheet: schemas.Sheet) -> list[dict]:
    """Return the accepted records of one file kind, with their source file path and encoding."""
    return [
        {"file_path": file["file_path"], "encoding": parsed.encoding, **record}
        for file, parsed in parse_delivered_files(folder)
        if file["file_kind"] == sheet.kind
        for record in parsed.accepted
    ]


def validate_export_files(folder: str) -> Counter:
    return Counter(
        (file["file_id"], *parsed[:3], len(parsed.accepted), parsed.rejected)
        for file, parsed in parse_delivered_files(folder)
    )


def quarantine_replay(folder: str) -> Counter:
    def clean_value(text: str | None) -> str | None:
        return None if text is None or text.strip() in NULL_PLACEHOLDERS else text

    def build_key(*parts: str | None) -> str | None:
        return " ".join(filter(None, map(clean_value, parts))).strip().lower() or None

    result = Counter()
    for file, initial_parse in parse_delivered_files(folder):
        file_info = file["file_id"], file["file_kind"], initial_parse.status != "ok"
        for record in parse_file(file, alias_suffix=" 2").accepted:
            name_columns = (
                "full_name",
                "first_name",
                "last_name",
                "given_name",
                "surname",
            )
            name = build_key(*map(record.get, name_columns))
            if file["file_kind"] == "reviewed":
                name = clean_value(record["full_name"])
            login, title, groups = (
                clean_value(record.get(c)) for c in ("login", "title", "member_of")
            )
            result[
                (*file_info, name, login, build_key(record.get("email")), title, groups)
            ] += 1
    return result


def stream_file_intake(folder: str) -> Counter:
    daily_counts: dict[tuple, list[tuple]] = {}
    for file, parsed in parse_delivered_files(folder):
        is_rejected = parsed.status != "ok"
        is_cp1252 = parsed.encoding == "cp1252"
        counts = (1, is_rejected, is_cp1252, len(parsed.accepted), parsed.rejected)
        daily_counts.setdefault(
            (file["file_kind"], file["delivered_at"].date()), []
        ).append(counts)
    return Counter(
        (*key, *map(sum, zip(*counts))) for key, counts in daily_counts.items()
    )


def findings(folder: str) -> set[tuple]:
    summary = get_expected_rows(folder, "findings_per_login", "login, findings")
    login_findings = {
        (report, login, "(none)")
        for login, reports in summary
        for report in reports.split(",")
    }
    additions = get_expected_rows(
        folder, "group_additions", "'group_additions', login, group_name"
    )
    return {row for row in login_findings if row[0] != "group_additions"} | set(
        filter(all, additions)
    )


def repeat_findings(folder: str) -> Counter:
    """Compare findings with the next review, simulated by shifting export timestamps back 90 days."""
    next_export_sql = """
        SELECT login, if(name = 'nan', 'Nan', name) AS given_name, email, title, member_of,
               COLUMNS('enabled|password_n')::TEXT, (COLUMNS('last_') - INTERVAL 90 DAY)::TEXT
        FROM (
            SELECT * FROM prepare_accounts WHERE login IS NULL
                OR login IN (SELECT login FROM merge_account_updates WHERE origin = 'export')
            UNION ALL BY NAME
            SELECT *, (SELECT min(name) FROM prepare_accounts a WHERE a.login = m.login) AS name
            FROM merge_account_updates m WHERE origin = 'feed'
        )
    """
    tables = {name: read_table(folder, name) for name in schemas.INPUT_TABLES}
    tables[schemas.FEED_TABLE] = [
        u for u in tables[schemas.FEED_TABLE] if u["modified"] < datetime(2024, 5, 1)
    ]
    with TemporaryDirectory() as tmp_dir:
        snapshot_folder = write_tables(Path(tmp_dir, "so_far"), **tables)
        tables["directory_accounts"] = run_reference_sql(
            snapshot_folder, next_export_sql
        ).to_pylist()
        tables["role_baseline"] = run_reference_sql(
            folder, "SELECT * FROM next_baseline"
        ).to_pylist()
        first = findings(folder)
        second = findings(write_tables(Path(tmp_dir, "later"), **tables))
    by_status = {
        "repeated": first & second,
        "gone": first - second,
        "new": second - first,
    }
    return Counter(
        (*finding, status) for status, rows in by_status.items() for finding in rows
    )


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (x != y)))
        prev_row = row
    return prev_row[-1]


def fuzzy_owner_candidates(folder: str) -> Counter:
    orphans = [
        pair
        for pair in get_expected_rows(folder, "orphan_accounts", "login, name")
        if all(pair)
    ]
    result = Counter()
    for (name,) in set(get_expected_rows(folder, "people_without_account", "name")) - {
        (None,)
    }:
        ranked = sorted(
            (edit_distance(name, account_name), login, account_name)
            for login, account_name in orphans
        )
        result.update(
            (name, login, account_name, distance, rank)
            for rank, (distance, login, account_name) in enumerate(ranked, start=1)
            if distance <= 2
        )
    return result


def find_components(cliques: list[list[str]]) -> set[frozenset]:
    component_by_node: dict[str, set[str]] = {}
    for clique in cliques:
        merged = set(clique).union(
            *(component_by_node.get(node, ()) for node in clique)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def identity_clusters(folder: str) -> Counter:
    rows = [
        *get_expected_rows(folder, "prepare_hr", "name, email"),
        *get_expected_rows(folder, "prepare_contractors", "name, email"),
        *get_expected_rows(folder, "prepare_accounts", "name, email, login"),
        *get_expected_rows(folder, "prepare_baseline", "name, email, login"),
    ]
    kinds = ("name", "email", "login")
    cliques = [
        [f"{kind}:{value}" for kind, value in zip(kinds, row) if value] for row in rows
    ]
    return Counter(
        (*node.split(":", 1), min(cluster), len(cluster))
        for cluster in find_components(cliques)
        for node in cluster
    )
