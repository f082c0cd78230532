"""Generate small random edge-case tables that satisfy key constraints but violate all other expectations.

Values are drawn from low-cardinality domains to force collisions, and any optional value, array or array element
may be null. All names, signatures and malformed payloads are synthetic test data.
"""

import hashlib
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

BLANKS = ["", " ", "\t", "　", "\xa0\n"]
SERIALS = [f"S{number}" for number in range(60)] + ["s1", " S2", *BLANKS]
BILL_NUMBERS = [f"B{number}" for number in range(80)] + BLANKS[:2]
WORKFLOW_IDS = ["1", "2", "3", "44", "55", "6\n", " 7", "x8", "９", *BLANKS[:2]]
WORKFLOW_NUMBERS = ["W1", "W2", "w1", "W1 ", "流程", *BLANKS[:2]]
NAMES = [
    "Affiliate Co",
    "AFFILIATE CO",
    "Affiliate Co ",
    "Affiliate Co\n",
    "Acme Ltd",
    " Acme Ltd　",
    "ＡＣＭＥ　Ｌｔｄ",
    "Acne Ltd",
    "Amce Ltd",
    "鹤坞商贸有限公司",
    "鹤坞商贸有限公",
    "É",
    "📦",
    "长" * 201,
    *BLANKS[:3],
]
KEYWORDS = [
    "goods",
    "goods",
    "for goods",
    " fee ",
    "　货款",
    "INV_26",
    "100%",
    "a%z",
    "A\\R",
    "[x]",
    "",
    " ",
]
MEMOS = [
    "goods",
    "paid for goods",
    "GOODS",
    "fee",
    "a fee paid",
    "3月货款",
    "INV📦26",
    "INV_26",
    "100 units",
    "a\nto\nz",
    "A\\R 7",
    "x",
    'say "hi" ~ * & \x01 règlement',
    "rent rent " * 60,
    *BLANKS[:2],
]
RESPONSE_BODIES = [
    '{"code":"200"}',
    '{"code":200}',
    '\n{ "code" : "SUCCESS" }\n',
    '{"status":1}',
    '{"status":"Success","rate":1.50}',
    '{"status":true}',
    '{"code":200.0}',
    '{"code":" 200"}',
    '{"code":"200\\n"}',
    '{"code":null,"status":"1"}',
    '{"code":[200]}',
    '{"Code":"200"}',
    '{"data":{"code":"200"}}',
    '[{"code":"200"}]',
    '{"code":"200"} trailing',
    '{"code":"200"},{"code":"200"}',
    '{"code":"200"}]}',
    '{"code":"200","msg":"cut',
    "{}",
    "200",
    "null",
    "<html>gateway gave up after 30 s</html>",
    "",
]
STEP_STATUSES = [
    {"IsSuccess": True, "SuccessEntitys": [{"Id": 7, "Number": "C7"}, {"Id": 8}]},
    {"IsSuccess": True, "SuccessEntitys": [{"Id": "9", "Number": 12}], "MsgCode": "1"},
    {"IsSuccess": True, "SuccessEntitys": [{}]},
    {"IsSuccess": True, "SuccessEntitys": [None]},
    {"IsSuccess": True, "SuccessEntitys": []},
    {"IsSuccess": True, "SuccessEntitys": {"Id": 1}},
    {"IsSuccess": False, "MsgCode": 1, "Message": "sign in"},
    {"IsSuccess": 1, "Message": ""},
    {
        "Errors": [{"Message": "a"}, None, {"Message": None}, {"Message": "乙"}],
        "Message": "see list",
    },
    {"MsgCode": 8, "IsSuccess": False, "Errors": [{}], "Note": "two  words"},
    {},
    "{}",
    [],
    None,
]


class _RowGenerator(random.Random):
    def maybe(self, values, null_rate=0.06):
        return None if self.random() < null_rate else self.choice(values)

    def amount(self, values):
        return self.maybe([Decimal(value) for value in values.split()], 0.04)

    def moment(self):
        # The first date is the spring DST transition in Central Europe; the second is the claim cutoff.
        day = self.choice(
            [datetime(2026, 3, 29), datetime(2026, 6, 15), *[datetime(2026, 11, 2)] * 9]
        )
        offsets = [
            timedelta(0),
            timedelta(days=30),
            timedelta(days=30, microseconds=1),
            timedelta(hours=2.5),
        ]
        return day + self.choice([*offsets, timedelta(seconds=self.uniform(0, 14_000))])

    def entries(self, factory):
        return self.maybe(
            [
                [
                    self.maybe([factory()])
                    for _ in range(self.choice([0, 1, 1, 1, 1, 2, 3]))
                ]
            ]
        )

    def status(self):
        return self.maybe([*"CCCCCCCCBBAD", "c", "b", "Z"])

    def bank_fields(self):
        return {
            "account_id": self.maybe([1, 1, 1, 1, 2, 3, 9, 0, -1]),
            "settle_type_id": self.maybe([1, 1, 1, 1, 0]),
            "cp_account": self.maybe([f"A{number}" for number in range(40)] + BLANKS),
            "cp_bank": self.maybe(["Bank", "", "bank "]),
            "cp_name": self.maybe(NAMES),
        }

    def cited_line(self, line_id):
        return {
            "line_id": line_id,
            "bank_seq_no": self.maybe(SERIALS),
            **self.bank_fields(),
        }

    def claim_header(self, claim_id):
        return {
            "claim_id": claim_id,
            "bill_no": self.maybe(BILL_NUMBERS),
            "received_amount": self.amount("100 100 100 0.50"),
            "claimed_amount": self.amount(
                "100 100.01 99.98 60 40 40.01 50 50 0 -10 0.50"
            ),
            "payer_id": self.maybe(range(8), 0.03),
            "org_id": self.maybe([1, 1, 2], 0.03),
        }

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def bank_txn(self, txn_id):
        return {
            **self.bank_fields(),
            "txn_id": txn_id,
            "bill_no": self.maybe(BILL_NUMBERS),
            "org_id": self.maybe([1, 1, 1, 2, 2, 2, *range(9)]),
            "bank_seq_no": self.maybe(
                SERIALS + [f"T{number}" for number in range(10)] * 10
            ),
            "txn_ts": self.maybe([self.moment()]),
            "posting_date": self.maybe([date(2026, 3, 29)]),
            "credit_amount": self.amount(
                "100 100 100 100.01 0.50 90 95 97 110 9000 0 -5"
            ),
            "debit_amount": self.amount("0 0 0 0 0 -1234.50"),
            "currency": self.maybe(["CNY"] * 8 + ["", "X" * 51], 0.3),
            "account_no": self.maybe(["001", "001", " " * 201]),
            "account_name": self.maybe(NAMES),
            "payer_id": self.maybe([1] * 30 + list(range(-1, 30))),
            "memo": self.maybe(MEMOS),
            "doc_status": self.status(),
            "sync_status": self.maybe([0, 0, 0, 0, 0, 1, 2, 3, 7], 0.1),
            "legacy_status": self.maybe([0, 0, 1, 2]),
        }

    def master_data(self):
        def make_record(kind, master_id, code, active=False):
            def make_localized_name():
                return {
                    "locale_id": self.maybe([2052, 2052, 1033]),
                    "name": self.maybe(["甲", "乙", "", "丙"]),
                }

            doc_status, forbid_status = (
                ("C", "A") if active else (self.status(), self.maybe("AAAB"))
            )
            row = {
                "kind": kind,
                "master_id": master_id,
                "code": code,
                "local_names": self.entries(make_localized_name),
            }
            return {**row, "doc_status": doc_status, "forbid_status": forbid_status}

        org_codes = ["104", "102", "108", "104", "102", "108 ", "", None]
        rows = [
            make_record("org", number, code, number in (1, 2))
            for number, code in enumerate(org_codes)
        ]
        rows += [
            make_record("keyword", number, code)
            for number, code in enumerate([*KEYWORDS, None])
        ]
        for kind in ("account", "inner_account", "user", "material"):
            rows += [
                make_record(kind, number, self.maybe(["X", "Y", "Z", ""]))
                for number in self.sample(range(6), 4)
            ]
        return rows

    def claim(self, claim_id):
        details = self.entries(
            lambda: {"detail_id": self.maybe(range(999)), **self.bank_fields()}
        )
        stored_fields = {
            "created_ts": self.maybe([self.moment()]),
            "doc_status": self.status(),
            "details": details,
        }
        return {**self.claim_header(claim_id), **stored_fields}

    def receipt_line(self, line_id):
        receipt_id = self.randrange(50)
        source_ids = range(receipt_id - 1, receipt_id + 2)
        id_format = self.choice(
            ["{}", " {}　", "+{}", "000{}", "{}.0", "{}x", "9999999999999999999{}", ""]
        )
        return {
            **self.bank_fields(),
            "line_id": line_id,
            "receipt_id": receipt_id,
            "receipt_date": self.maybe([self.moment().date()]),
            "section": self.choice(["source", "source", "entry", "rec"]),
            "src_type": self.maybe(["CLAIM", "CLAIM", "CLAIM", "ORDER"]),
            "src_id": self.maybe([*source_ids, 0], 0.15),
            "alt_src_id": self.maybe([id_format.format(self.choice(source_ids))]),
            "amount": self.amount("100 100 60 40"),
        }

    def pay_bill(self, bill_type, bill_id):
        return {
            "bill_type": bill_type,
            "bill_id": bill_id,
            "bill_date": self.maybe(
                [date(2026, 3, 31), date(2026, 4, 1), date(2026, 8, 1)]
            ),
            "user_id": self.maybe(range(7)),
            "workflow_id": self.maybe(WORKFLOW_IDS),
            "workflow_no": self.maybe([*WORKFLOW_NUMBERS, "W9"]),
            "notify_status": self.maybe([0, 1, 2, 2, 5], 0.2),
            "bank_lines": self.entries(
                lambda: {
                    "line_id": self.maybe(range(9)),
                    "bank_status": self.maybe("FFCCAf"),
                }
            ),
        }

    def installment(self):
        return {
            "seq": self.maybe(range(4)),
            "ratio": self.amount("100 100.01 50 50"),
            "amount": self.amount("10 10 5"),
            "is_prepayment": self.maybe([0, 1]),
            "remarks": self.maybe(["", "on delivery"]),
        }

    def purchase_order(self, po_id):
        def make_order_line():
            ids = {
                name: self.maybe(range(9))
                for name in ("line_id", "base_unit_id", "price_unit_id")
            }
            return {
                **ids,
                "seq": self.maybe([1]),
                "material_id": self.maybe([1, 2]),
                "amount": self.amount("10"),
            }

        installments = self.entries(
            lambda: {**self.installment(), "installment_id": self.maybe(range(999))}
        )
        return {
            "po_id": po_id,
            "bill_no": self.maybe(["P"]),
            "order_lines": self.entries(make_order_line),
            "installments": installments,
        }

    def staged_row(self):
        line = {
            "material_id": self.maybe([0, 1, 1, 2]),
            "material_seq": self.maybe([1, 1, 1, 2]),
        }
        quantities = {"qty": self.amount("1.50"), "price": self.amount("2")}
        return {"po_id": self.randrange(70), **self.installment(), **line, **quantities}

    def doc_event(self, event_id):
        return {
            **self.claim_header(self.maybe(range(30, 260))),
            "event_id": event_id * 20_000,
            "run_id": event_id // 3 + self.choice([0, 0, 0, -9]),
            "event_ts": self.moment(),
            "operation": self.choice(
                ["claim_save"] * 5 + ["bank_push", "bill_notice", "order_submit"]
            ),
            "user_id": self.maybe(range(5)),
            "txn_id": self.maybe(range(650)),
            "bill_type": self.maybe(["payment", "refund", "refund", "request"]),
            "bill_id": self.maybe(range(55)),
            "po_id": self.maybe(range(70)),
            "saved_lines": self.entries(
                lambda: self.cited_line(self.maybe(range(999)))
            ),
            "refused_step": self.maybe(["submit", "approve", "other"], 0.7),
            "result_messages": self.entries(
                lambda: self.choice(["closed", "Closed", "closed ", *BLANKS[:2]])
            ),
            "validation_errors": self.entries(
                lambda: self.choice(["closed", "缺少", "　"])
            ),
        }

    def logged_request(self):
        signature = hashlib.md5(b"ledger-testnot-a-secret20260301").hexdigest()
        header = {
            "systemid": self.maybe(["ledger-test"]),
            "currentDateTime": 20260301,
            "Md5": self.maybe([signature]),
        }
        record = {
            "dffsesr": self.maybe(["100.00", "100"]),
            "jylsh": self.maybe(SERIALS),
            "zy": self.maybe(MEMOS),
        }
        data = self.choice(
            [[{"mainTable": record}]] * 6
            + [[], [{"mainTable": "{}"}], {"mainTable": record}]
        )
        payload = json.dumps({"data": data, "header": self.maybe([header] * 6 + [{}])})
        return self.maybe([payload] * 8 + [payload[:-1], "　"])

    def call(self, log_id):
        channel = self.choice(
            ["collection"] * 5 + ["workflow"] * 4 + ["save", "submit", "approve", ""]
        )
        keys = {"collection": BILL_NUMBERS, "workflow": WORKFLOW_IDS}.get(
            channel, BILL_NUMBERS[-30:]
        )
        status = self.choice(STEP_STATUSES[:2] * 5 + STEP_STATUSES)
        step_response = json.dumps(
            {"Result": {"ResponseStatus": status}}, indent=1, ensure_ascii=False
        )
        is_step = channel in ("save", "submit", "approve") and self.random() < 0.9
        return {
            "log_id": log_id,
            "channel": channel,
            "log_key": self.maybe(keys),
            "request": self.logged_request(),
            "http_status": self.maybe([200, 200, 200, 299, 199, 300]),
            "response": self.maybe([step_response] if is_step else RESPONSE_BODIES),
            "created_ts": self.moment(),
            "sync_ts": self.maybe([self.moment()]),
        }


def generate_edge_case_rows(seed):
    """Generate rows for every table. The output is deterministic for a given seed."""
    generator = _RowGenerator(seed)
    workflows = [
        {
            "request_id": generator.randrange(-2, 9),
            "workflow_no": generator.maybe(WORKFLOW_NUMBERS),
        }
        for _ in range(20)
    ]
    return {
        "bank_txn": [
            generator.bank_txn(number) for number in generator.sample(range(600), 600)
        ],
        "master_data": generator.master_data(),
        "payer": [
            {
                "payer_id": number,
                "payer_code": generator.maybe(["P", " "]),
                "payer_name": generator.maybe(NAMES[2::2]),
            }
            for number in range(20)
        ],
        "claim": [generator.claim(number) for number in range(-1, 220)],
        "claim_line": [
            {**generator.cited_line(number), "claim_id": generator.randrange(-1, 240)}
            for number in range(330)
        ],
        "receipt_line": [generator.receipt_line(number) for number in range(220)],
        "pay_bill": [
            generator.pay_bill(kind, number)
            for kind in ("payment", "refund", "request")
            for number in range(50)
        ],
        "workflow_ref": generator.with_repeats(workflows),
        "purchase_order": [generator.purchase_order(number) for number in range(60)],
        "plan_staging": generator.with_repeats(
            [generator.staged_row() for _ in range(80)]
        ),
        "doc_event": generator.with_repeats(
            [generator.doc_event(number) for number in range(700)]
        ),
        "sync_log": generator.with_repeats(
            [generator.call(number) for number in range(700)]
        ),
    }
