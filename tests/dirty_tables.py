"""Dirty input tables with frequent key collisions, nulls, duplicates and boundary timestamps.

All people, accounts and files here are synthetic test data.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from rollcall import schemas

FIRST_NAMES = ["Ann", "Nan", "Zoë", "Zoë", "ÉMILIE", "Иван", "Bo", 'Cy "C"']
LAST_NAMES = ["Le", "Lee", "O’Neil", "Abel, Jr.", "Dunn", "Dunne", "Eng", "Fox"]
TITLES = [
    "Analyst",
    "Clerk",
    "Lead\nEngineer",
    "Fee 40 €",
    "back\\slash\\",
    "#1",
    "Intern",
    "CFO",
]
PLACES = ["Finance", "Sales", "Port Évrane"]
GROUPS = [
    *(
        "All Staff",
        "VPN",
        "Payments Request",
        "Payments Approve",
        "Payee Edit",
        "Code Commit",
    ),
    *("Release Deploy", "NA", "CN=Ops", "eops", "ops", "Café Rota", "a", "a b"),
]
PLACEHOLDERS = [None, None, "", " ", "NA", "N/A\t", "NULL", "NaN", "\xa0nan"]
FLAGS = ["True", "True", "TRUE ", "true", "False", "unknown", "1"]
TIMES = [
    *(
        "2023-12-18 00:00:00",
        "2023-12-17 23:59:59",
        "2023-06-21 00:00:00",
        "6/20/2023 11:59:59 PM",
    ),
    *(
        "2023-03-12 02:30:00",
        "03/12/2023 02:30:00 AM",
        "1/31/2024 12:00:00 AM",
        "never",
    ),
    *(
        "2024-02-30 10:00:00",
        "1970-01-01 00:00:00",
        "2024-02-08 00:00:00",
        "2031-01-01 00:00:00",
    ),
]
PEOPLE = [(first, last) for first in FIRST_NAMES for last in LAST_NAMES]


class _DirtyDataGenerator(random.Random):
    def smudge(self, text: str, null_rate: float = 0.08) -> str | None:
        if self.random() < null_rate:
            return self.choice(PLACEHOLDERS)
        return self.choice([text] * 12 + [text.upper(), f" {text}\xa0", f"\t{text}"])

    def person(self) -> int:
        return self.randrange(len(PEOPLE))

    def name(self, person_id: int) -> str:
        return " ".join(PEOPLE[person_id])

    def email(self, person_id: int) -> str | None:
        variants = [
            f"u{person_id}@home.test",
            f"u{person_id}@example.com.relay.test",
            "desk@example.com",
        ]
        return self.smudge(
            self.choice(
                [f"u{person_id}@example.com"] * 7
                + variants
                + [f"u{self.person()}@example.com"]
            )
        )

    def login(self, person_id: int) -> str:
        variants = [
            f"a-u{person_id}",
            f"a-u{person_id}",
            f"ua-{person_id}",
            f"svc.{person_id}",
            "SamAccountName",
        ]
        return self.choice([f"u{person_id}"] * 9 + variants)

    def groups(self) -> str | None:
        memberships = [
            group
            for rank, group in enumerate(GROUPS)
            if self.random() < 0.9 - 0.06 * rank
        ]
        self.shuffle(memberships)
        return self.smudge(
            ",".join(
                self.smudge(group, 0.02) or ""
                for group in memberships + memberships[:1]
            )
        )

    def employee(self) -> dict:
        person_id = self.person()
        return {
            "first_name": self.smudge(PEOPLE[person_id][0]),
            "last_name": self.smudge(PEOPLE[person_id][1]),
            "email": self.email(person_id),
            "title": self.smudge(self.choice(TITLES)),
            "supervisor": self.smudge(
                self.name(self.choice([0, 9, person_id, self.person()]))
            ),
            "department": self.smudge(self.choice(PLACES)),
            "office": self.smudge(self.choice(PLACES)),
        }

    def account(self) -> dict:
        person_id = self.person()
        return {
            "login": self.smudge(self.login(person_id)),
            "given_name": self.smudge(
                self.choice([PEOPLE[person_id][0]] * 9 + ["Robot"])
            ),
            "surname": self.smudge(PEOPLE[person_id][1]),
            "email": self.email(person_id),
            "title": self.smudge(self.choice(TITLES)),
            "member_of": self.groups(),
            **{
                column: self.smudge(self.choice(FLAGS))
                for column in schemas.ACCOUNT_FLAG_COLUMNS
            },
            **{
                column: self.smudge(self.choice(TIMES))
                for column in schemas.ACCOUNT_TIMESTAMP_COLUMNS
            },
        }

    def former(self) -> dict:
        person_id = self.randrange(len(PEOPLE) - 8)
        return {
            "full_name": self.smudge(self.name(person_id)),
            "email": self.email(person_id),
            "login": self.smudge(self.login(person_id)),
            "title": self.smudge(self.choice(TITLES[:-2])),
            "job_role": self.smudge(self.choice(TITLES)),
            "department": self.smudge(self.choice(PLACES)),
            "office": self.smudge(self.choice(PLACES)),
            "member_of": self.groups(),
            "admin_member_of": self.smudge(self.choice(["Root", "ops, Vault"]), 0.7),
        }

    def contractor(self) -> dict:
        person_id = self.person()
        return {
            "full_name": self.smudge(self.name(person_id)),
            "email": self.email(person_id),
        }

    def claim(self) -> dict:
        person_id = self.person()
        name = self.smudge(self.name(person_id).lower(), 0.2)
        return {"full_name": name, "login": self.smudge(self.login(person_id))}

    def link(self) -> dict:
        child, *parents = self.sample(
            [*GROUPS[5:], "Root", "Vault", "x", "y"], self.choice([2, 3])
        )
        return {
            "group_name": self.smudge(child),
            "member_of": self.smudge(", ".join(parents)),
        }

    def update(self, update_id: int) -> dict:
        person_id = self.choice([0, 0, 0, 1, 2, self.person()])
        modified = datetime(2024, 2, 1) + timedelta(
            days=self.choice([-3, 0, 0, 7, 38, 45, 92]),
            hours=self.choice([0, 0, 2]),
            minutes=self.choice([0, 5, 10, 20, 30, 40]),
            seconds=self.choice([0, 0, 1]),
        )
        timestamps = [modified, modified, modified - timedelta(days=50), None]
        return {
            "update_id": update_id,
            "login": self.login(person_id),
            "modified": modified,
            "collected_at": modified
            + timedelta(hours=self.choice([0, 0, 48, 49, 2000])),
            "is_deleted": self.random() < 0.1,
            "email": self.email(person_id),
            "title": self.smudge(TITLES[0]),
            "member_of": self.choice(["VPN, ops", "OPS,vpn,", "VPN", self.groups()]),
            **{
                column: self.choice([True] * 6 + [False, None])
                for column in schemas.ACCOUNT_FLAG_COLUMNS
            },
            **{
                column: self.choice(timestamps)
                for column in schemas.ACCOUNT_TIMESTAMP_COLUMNS[:-1]
            },
        }

    def delivery(self, file_id: int) -> dict:
        factories = [
            self.employee,
            self.account,
            self.former,
            self.contractor,
            self.claim,
        ]
        sheet, make_record = self.choice(list(zip(schemas.SHEETS, factories)))
        fields = [*zip(sheet.headers, sheet.columns), ("Extra", "title")]
        fields = self.sample(fields, len(fields) - self.choice([0, 0, 1]))

        buffer = io.StringIO()
        line_end = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        buffer.write(self.choice(["", line_end * 3]))
        if sheet.has_preamble:
            buffer.write(
                self.choice(["#TYPE export", '"an open quote – x', "a,b"]) + line_end
            )
        writer.writerow(self.choice([header, f" {header}\t"]) for header, _ in fields)
        for _ in range(self.choice([0, 3, 12])):
            record = make_record()
            values = [record.get(column) for _, column in fields]
            writer.writerow(
                self.choice([values] * 8 + [values[:-2], [*values, ""], []])
            )

        content = self.choice(
            [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")] * 8 + [""]
        )
        return {
            "file_id": file_id,
            "file_path": f"{sheet.kind}/site{file_id}.csv",
            "file_kind": sheet.kind,
            "delivered_at": datetime(2024, 2, self.randint(1, 4), self.choice([0, 23])),
            "file_bytes": content.encode(
                self.choice(["utf-8", "utf-8-sig", "cp1252"]), "replace"
            ),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10)


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    generator = _DirtyDataGenerator(seed)
    table_specs = {
        schemas.ROSTER.table: (generator.employee, 70),
        schemas.DIRECTORY.table: (generator.account, 130),
        schemas.BASELINE.table: (generator.former, 80),
        schemas.CONTRACTORS.table: (generator.contractor, 12),
        schemas.REVIEWED.table: (generator.claim, 25),
        schemas.NESTING_TABLE: (generator.link, 12),
    }
    tables = {
        name: generator.with_repeats([make_record() for _ in range(count)] + [{}])
        for name, (make_record, count) in table_specs.items()
    }
    tokens = {
        "service_login": ["svc.", "a-", "a-", "c.1", "", "$", "("],
        "admin_name": ["robot"],
    }
    return tables | {
        schemas.TOKENS_TABLE: [
            {"token": t, "applies_to": scope} for scope in tokens for t in tokens[scope]
        ],
        schemas.FEED_TABLE: generator.with_repeats(
            [generator.update(update_id) for update_id in range(400)]
        ),
        schemas.DELIVERIES_TABLE: [
            generator.delivery(file_id) for file_id in range(60)
        ],
        schemas.LABELS_TABLE: [
            {
                "login": generator.login(generator.person()),
                "account_kind": generator.smudge(kind),
            }
            for kind in ["employee", "employee", "admin"] * 10
        ],
    }
