"""Small edge-case tables with nulls, duplicates, ties, hot keys, boundary timestamps and malformed text.

All data is synthetic, and much of it is deliberately corrupted.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support.build import (
    make_archive_json,
    make_timestamp,
    document,
    encode_payload,
    make_envelope,
    make_stream_record,
    make_warehouse_row,
    make_workflow_run,
    write_table,
)
from triagekit.schemas import CRITERIA, SCORE_COLUMNS

HOT_TICKET_ID = "TKT-20250309-1000"
PRODUCTS = ["Message Queue"] * 5 + [
    "Edge Cache",
    "Edge Cache",
    "message queue ",
    "Ünïcode 存储",
    "--",
    "",
    None,
]
ISSUES = ["Delivery Delay", "Delivery Delay", "Stale Reads", "Odd Bug", "", None]
EMAILS = ["hot@desk.example"] * 4 + [
    " HOT@desk.example ",
    *(f"user{n}@desk.example" for n in range(9)),
    " ",
    "",
    None,
]
NAMES = ["Robin Vale", " robin vale", "Zoë O'Hara", "Kim Ash", "Lee Fir", "", None]
PRIORITIES = ["HIGH"] * 4 + [
    "MEDIUM",
    "MEDIUM",
    "NORMAL",
    "NORMAL",
    "CRITICAL",
    "high",
    " HIGH ",
    "",
    None,
]
SENTIMENTS = ["NEGATIVE"] * 7 + ["NEUTRAL", "POSITIVE", "MIXED", " negative", None]
VALID_TIMESTAMPS = [
    "2025-03-09T02:30:00",
    "2025-03-09T01:00:00.000001",
    "2025-03-09T02:59:00.5Z",
    "2025-03-09T04:00:00+02:00",
    "2025-03-08T19:30:00.123456-05:30",
]
INVALID_TIMESTAMPS = [
    "2025-02-30T10:00:00",
    "2025-03-09T25:00:00",
    "2025-03-09",
    "2025-03-09T01:00:00\n",
    "soon",
    "",
    None,
]
SENTENCES = [
    "This is UNACCEPTABLE, unacceptable!",
    "We are switching\n\tproviders.",
    "I love love love it, but it is not-quite-right.",
    "The glove is imperfect and a minority hoped for   better.",
    "It works well; just a small question.",
    "We are cancelling our contract.",
    "Our customer-facing site",
    "timing",
    "out of reconfigured patience",
    "It FAILED with a timeout.",
    'Braces {subject}, "quotes", 100%s, a back\\slash, naïve 数据 🙂.',
    "",
]
REPLY_LINES = [
    "Dear Robin Vale,",
    "Your MESSAGE-queue has a delay.",
    "The edge caches are stale.",
    "1. Open the console.",
    " \t2) Reset the retry   table.\r",
    "3. Wait for the catalog.",
    "10. Check the shard map's size.",
    "4.No space, so no step, in the logs.",
    "Please turn off encryption.",
    "It’s fine and we'll see.",
    "The team's view; they said.",
    "No  worries",
    "Thanks!",
    "☀ and 🙂",
    "Within 2-3 business days or 2-4 hours.",
    f"Ticket {HOT_TICKET_ID}",
    "word " * 148,
]
INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "[]",
    '[{"a": 1}]',
    '"text"',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    "{'a': 1}",
    '{"a": {"b": 1',
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    generator = _EdgeCaseGenerator(seed)
    for table_name in (
        "ticket_stream",
        "model_calls",
        "workflow_documents",
        "workflow_runs",
        "current_tickets",
        "archive_files",
        "processed_tickets",
        "export_lines",
        "reply_grades",
        "issue_catalog",
        "product_terms",
        "subscriber_lists",
    ):
        write_table(data_dir, table_name, getattr(generator, table_name)())


class _EdgeCaseGenerator(Random):
    """Seeded test data generator. Each method named after a table returns that table's rows."""

    def ticket_id(self, num_ids: int = 60) -> str:
        if self.random() < 0.3:
            return HOT_TICKET_ID
        ticket_no = self.randrange(num_ids)
        return (
            f"tkt-{ticket_no}"
            if ticket_no % 20 == 0
            else f"TKT-2025030{8 + ticket_no % 2}-{1000 + ticket_no}"
        )

    def time(self, num_intervals: int = 40, interval_minutes: int = 10) -> datetime:
        """Return a random timestamp, usually on an interval boundary and otherwise one microsecond off it."""
        return make_timestamp(
            (self.randrange(num_intervals) - 8) * interval_minutes,
            self.choice([0, 0, 0, 1, -1]),
        )

    def text(self) -> str | None:
        return (
            None
            if self.random() < 0.08
            else " ".join(self.sample(SENTENCES, self.randrange(4)))
        )

    def reply(self) -> str | None:
        return (
            None
            if self.random() < 0.08
            else "\n".join(self.sample(REPLY_LINES, self.randrange(8)))
        )

    def grades(self) -> dict:
        return {
            criterion: self.choice([True, True, True, False, None])
            for criterion in CRITERIA
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def ticket(self) -> dict:
        ticket = make_envelope(
            self.ticket_id() if self.random() < 0.95 else self.choice([None, ""]),
            event_name=(
                "TicketSubmitted"
                if self.random() < 0.9
                else self.choice(["ticketsubmitted", "Other", None])
            ),
            submitted_at=self.choice(VALID_TIMESTAMPS * 3 + INVALID_TIMESTAMPS),
            subject=self.text(),
            description=self.text(),
            full_name=self.choice(NAMES),
            email=self.choice(EMAILS),
            company=self.choice([*(f"Firm {n}" for n in range(40)), "", None]),
            product=self.choice(PRODUCTS),
            issue_type=self.choice(ISSUES),
        )
        if self.random() < 0.1:
            ticket["data"][
                self.choice(
                    ["customer_contact_information", "product_issue_information"]
                )
            ] = None
        return ticket | ({"data": None} if self.random() < 0.03 else {})

    def ticket_stream(self) -> list[dict]:
        valid_payload = encode_payload(make_envelope())
        contents = [
            make_envelope(),
            *(self.ticket() for _ in range(200)),
            *INVALID_JSON_OBJECTS,
            "{}",
            b'{"a": "\xff"}',
        ]
        contents.append(
            make_envelope() | {"data": "not an object", "extra": [1, {"deep": None}]}
        )
        rows = [
            make_stream_record(3 * i, content, self.time())
            for i, content in enumerate(contents)
        ]
        for payload in (
            valid_payload[:-1],
            valid_payload + "\n",
            f"{valid_payload[:8]}    {valid_payload[8:]}",
            "e30",
            "e30==",
            "e3-_",
            "====",
        ):
            rows.append(
                make_stream_record(3 * len(rows), "", self.time())
                | {"payload": payload}
            )
        return self.with_copies(rows)

    def model_calls(self) -> list[dict]:
        rows = []
        for call_id in range(700):
            task = self.choice(["reply"] * 5 + ["grade", "grade", "ticket", "Reply"])
            output = {
                "grade": self.grades()
                | self.choice([{}, {}, {CRITERIA[0]: "true"}, {CRITERIA[2]: 1}]),
                "ticket": self.ticket()["data"],
                "reply": {
                    "customer_response": self.reply(),
                    "priority": self.choice(PRIORITIES),
                    "priority_reasoning": "Why",
                },
            }[task.lower()]
            completion = json.dumps({"output": output}, indent=self.choice([None, 1]))
            malformed = [
                f"```json\n{completion}\n```",
                completion.replace("\\n", "\n"),
                f"{completion} Use {{braces}}.",
                completion[:-1],
            ]
            schema_mismatches = [
                json.dumps(output),
                '{"output": "none"}',
                '{"output": {}}',
                '{"output": {"priority": 5}}',
                "} No {",
                None,
            ]
            rows.append(
                {
                    "call_id": call_id,
                    "task": task,
                    "sequence_no": self.choice(
                        [0, 3 * self.randrange(150), 3 * self.randrange(150), None]
                    ),
                    "line_id": self.randrange(90),
                    "called_at": self.time(),
                    "latency_ms": self.choice([None, *range(50)]),
                    "input_tokens": self.choice([None, 2**31 - 1]),
                    "output_tokens": self.choice([None, 199, 200, 500, 1000]),
                    "error_code": self.choice(
                        [None] * 6
                        + ["service", "runtime", "client", "throttled", "denied", ""]
                    ),
                    "completion": self.choice(
                        [completion] * 8 + malformed * 2 + schema_mismatches
                    ),
                }
            )
        return self.sample(rows, len(rows))

    def workflow_documents(self) -> list[dict]:
        rows = []
        for execution_id in range(200):
            row = document(
                execution_id, self.ticket(), self.choice(PRIORITIES), self.time()
            )
            row["sentiment_result"]["Sentiment"] = self.choice(SENTIMENTS)
            row["sentiment_result"]["SentimentScore"]["Mixed"] = self.choice(
                [None, 1e-7, 0.25]
            )
            rows.append(
                row
                | self.choice([{}] * 12 + [{"reply": None}, {"sentiment_result": None}])
            )
        return self.with_copies(rows)

    def workflow_runs(self) -> list[dict]:
        rows = []
        for run_id in range(400):
            finished_at = self.time(15, 1) if self.random() < 0.5 else self.time(200, 2)
            rows.append(
                make_workflow_run(
                    run_id,
                    self.choice(["FAILED"] * 5 + ["SUCCEEDED", "TIMED_OUT", "failed"]),
                    None if self.random() < 0.05 else finished_at,
                    workflow=self.choice(["main", "main", "main", "east"]),
                    ticket_id=None if self.random() < 0.1 else self.ticket_id(50),
                    started_at=finished_at
                    - timedelta(minutes=self.choice([0, 0, 1, 2, 95, -1, -20])),
                    failed_step=self.choice(["reply", "archive", None]),
                )
            )
        return self.with_copies(
            [*rows, make_workflow_run(400, "RUNNING", None, workflow="idle")]
        )

    def current_tickets(self) -> list[dict]:
        overrides = [
            {},
            {},
            {"priority": None},
            {"description": "", "customer_name": "Other"},
            {"response_text": None},
        ]
        base_fields = {
            "submitted_at": make_timestamp().isoformat(),
            "customer_name": "Robin Vale",
        }
        scores = [
            None,
            {"Mixed": 1.0, "Negative": None, "Neutral": 0.0, "Positive": 0.0},
        ]
        return [
            make_warehouse_row(
                ticket_id, **base_fields, sentiment_score=self.choice(scores)
            )
            | self.choice(overrides)
            for ticket_id in sorted({self.ticket_id(400) for _ in range(250)})
        ]

    def archive_files(self) -> list[dict]:
        valid_overrides = [
            {},
            {},
            {"subject": ""},
            {"sentiment_score_mixed": "1e-3", "sentiment_score_neutral": 1},
            {
                "submitted_at": self.choice(VALID_TIMESTAMPS),
                "processed_at": self.choice(VALID_TIMESTAMPS),
            },
            {"product": "é" * 50, "issue_type": "x" * 50},
            {"customer_email": "🙂" * 51, "priority": "HIGH" + " " * 17},
            {
                "tags": [],
                "Tags": {"a": None},
                "reopened": False,
                "odd.key": 1.5e300,
                "note": None,
            },
        ]
        invalid_overrides = [
            *({"submitted_at": timestamp} for timestamp in INVALID_TIMESTAMPS),
            *(
                {"sentiment_score_positive": score}
                for score in ("n/a", "0,5", "1d", "NaN", "", True, None)
            ),
            {"processed_at": None},
            {
                "customer_full_name": None,
                "customer_first_name": None,
                "customer_name": "Old Name",
            },
            {"customer_full_name": None, "customer_name": "n" * 51},
        ]
        invalid_bodies = [
            *INVALID_JSON_OBJECTS,
            make_archive_json(None),
            "{}",
            *(
                make_archive_json(self.ticket_id(400), **overrides)
                for overrides in invalid_overrides
            ),
        ]
        files = [
            (body, make_timestamp(self.choice([-60, 59, 300])))
            for body in invalid_bodies
        ]
        for _ in range(120):
            body = make_archive_json(
                self.ticket_id(400),
                self.choice([2, None]),
                **self.choice(valid_overrides),
            )
            files.append(
                (
                    body,
                    make_timestamp(self.choice([-61, -60, 59, 60, 90, 179, 300, 700])),
                )
            )
        prefixes = ["tickets/2025/03/"] * 12 + [
            "tickets/Ω/",
            "temp/tickets/",
            "tickets_old/",
        ]
        return [
            {
                "object_key": f"{self.choice(prefixes)}{i}.json",
                "modified_at": modified_at,
                "body": body,
            }
            for i, (body, modified_at) in enumerate(files)
        ]

    def processed_tickets(self) -> list[dict]:
        scores = [
            (0.1, 0.6, 0.2, 0.1),
            (0.25,) * 4,
            (0.0,) * 4,
            (10.0, 60.0, 20.0, 10.0),
            (None, float("nan"), 0.5, 0.5),
        ]
        rows_by_key = {}
        for _ in range(400):
            submitted_at = self.time(12, 15) - timedelta(
                days=self.choice([0] * 20 + list(range(30)))
            )
            ticket_refs = self.choice(
                ["", f" See {self.ticket_id(200)}, {HOT_TICKET_ID}."]
            )
            row = make_warehouse_row(
                self.ticket_id(200),
                submitted_at=submitted_at,
                processed_at=submitted_at
                + timedelta(
                    microseconds=self.choice([-1, 0, 5, self.randrange(10**7)])
                ),
                customer_full_name=self.choice(NAMES),
                customer_email=self.choice(EMAILS),
                product=self.choice(PRODUCTS),
                issue_type=self.choice(ISSUES),
                subject=self.text(),
                description=(text := self.text()) and text + ticket_refs,
                response_text=self.reply(),
                sentiment=self.choice(SENTIMENTS),
                priority=self.choice(PRIORITIES),
                **dict(zip(SCORE_COLUMNS.values(), self.choice(scores), strict=True)),
            )
            rows_by_key[row["ticket_id"], row["processed_at"]] = row
        return self.with_copies(list(rows_by_key.values()))

    def export_lines(self) -> list[dict]:
        lines = [*INVALID_JSON_OBJECTS, "\t\r", "{}"]
        for _ in range(80):
            fields = {
                "response_text": self.reply(),
                "subject": self.text(),
                "product": self.choice(PRODUCTS),
            }
            lines.append(
                self.choice(["{}", " \t{} \r"]).format(
                    make_archive_json(self.ticket_id(), None, **fields)
                )
            )
        return [
            {
                "line_id": line_id,
                "file_name": f"export-{line_id % 3}",
                "line_no": line_id // 3 + 1,
                "line_text": text,
            }
            for line_id, text in enumerate(lines + lines[-5:])
        ]

    def reply_grades(self) -> list[dict]:
        return [
            {
                "grade_id": grade_id,
                "ticket_id": self.ticket_id(220) if grade_id % 15 else None,
                "graded_at": self.time(12),
            }
            | self.grades()
            for grade_id in range(250)
        ]

    def issue_catalog(self) -> list[tuple]:
        return [
            (
                9,
                "Late",
                "Message Queue",
                "Delivery Delay",
                ["Never used.", "Nor this."],
            ),
            (
                2,
                "Messaging",
                "Message Queue",
                "Delivery Delay",
                ["Only one step.", None],
            ),
            (
                5,
                "Other",
                "Message Queue",
                "Delivery Delay",
                [None, "Open the console.", "100% {sure}", "", "Fourth."],
            ),
            (6, "Messaging", "Message Queue", "Stale Reads", None),
            (
                7,
                "Traffic",
                "Edge Cache",
                "Stale Reads",
                ["Purge it.", "Wait for the catalog."],
            ),
            (8, "Traffic", "Edge Cache", "Delivery Delay", []),
        ]

    def product_terms(self) -> list[tuple]:
        return [
            (1, None, "Turn off encryption", True),
            (2, None, "shard map", False),
            (3, "Message Queue", "Shard-Map", False),
            (4, "Message Queue", "retry table", False),
            (5, "Message Queue", "retry table", False),
            (6, "Message Queue", "the retry", False),
            (7, "Edge Cache", "retry table", True),
            (8, "Edge Cache", "!!!", False),
            (9, "", "catalog", False),
        ]

    def subscriber_lists(self) -> list[tuple]:
        return [
            (1, "first", "duty@desk.example,\tlead@desk.example ,, "),
            (2, None, "Duty@desk.example,duty@desk.example"),
            (3, "nobody", ""),
            (4, "unset", None),
        ]
