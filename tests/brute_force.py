"""Pure-Python reference implementations of the jobs that cannot be expressed in SQL."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

from ledgerflow.plans.claims.batches import BATCH_KEY
from tests.support import read_table_rows


def is_blank(text):
    return not (text or "").strip()


def groups_by_token(edges):
    """Map each member to its connected component's (min member, member count, token count), given (member, token or None) edges."""
    tokens_by_member = defaultdict(set)
    members_by_token = defaultdict(set)
    for member, token in edges:
        tokens_by_member[member] |= {token} - {None}
        members_by_token[token].add(member)
    components = {}
    for start in tokens_by_member:
        if start in components:
            continue
        members, tokens, frontier = set(), set(), {start}
        while frontier:
            members |= frontier
            new_tokens = {
                token for member in frontier for token in tokens_by_member[member]
            } - tokens
            tokens |= new_tokens
            frontier = {
                member for token in new_tokens for member in members_by_token[token]
            } - members
        components.update(
            dict.fromkeys(members, (min(members), len(members), len(tokens)))
        )
    return components


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def replay_saves(data_dir):
    """Apply the saves in run order; return the released claims and a summary of each batch."""
    converted_ids = {
        line["src_id"]
        for line in read_table_rows(data_dir, "receipt_line")
        if (line["section"], line["src_type"]) == ("source", "CLAIM")
    }
    txns = read_table_rows(data_dir, "bank_txn")
    pre_cutoff_seq_nos = {
        txn["bank_seq_no"]
        for txn in txns
        if txn["txn_ts"] and txn["txn_ts"] < datetime(2026, 6, 15)
    } - {None}
    saves_by_run = defaultdict(dict)
    for event in sorted(
        read_table_rows(data_dir, "doc_event"), key=lambda event: event["event_id"]
    ):
        if (
            event["operation"] == "claim_save"
            and event["claim_id"] is not None
            and event["claim_id"] not in converted_ids
        ):
            saves_by_run[event["run_id"]][event["claim_id"]] = event

    open_batches = defaultdict(dict)
    key_by_claim = {}
    released = {}
    history = {}
    for run_id in sorted(saves_by_run):
        affected_keys = set()
        for claim_id, save in saves_by_run[run_id].items():
            if claim_id in released:
                continue
            open_batches[key_by_claim.pop(claim_id, None)].pop(claim_id, None)
            lines = [line or {} for line in save["saved_lines"] or [None]]
            key = tuple({**save, **lines[0]}.get(name) for name in BATCH_KEY)
            if None in key:
                continue
            affected_keys.add(key)
            bank_seq_nos = [line.get("bank_seq_no") for line in lines]
            if (
                save["refused_step"] != "submit"
                and not is_blank(bank_seq_nos[0])
                and pre_cutoff_seq_nos.isdisjoint(bank_seq_nos)
            ):
                open_batches[key][claim_id], key_by_claim[claim_id] = (
                    save["claimed_amount"],
                    key,
                )
                history.setdefault(key, [])
        for key in affected_keys:
            amounts = open_batches[key].values()
            if (
                amounts
                and None not in amounts
                and abs(sum(amounts) - key[0]) <= Decimal("0.01")
            ):
                amount_by_claim = open_batches.pop(key)
                history[key].append((run_id, len(amount_by_claim)))
                release = {
                    "run_id": run_id,
                    "lead_claim_id": min(amount_by_claim),
                    "batch_total": sum(amounts),
                }
                for claim_id, amount in amount_by_claim.items():
                    released[claim_id] = {
                        "claim_id": claim_id,
                        "claimed_amount": amount,
                        **release,
                    }

    summary = [
        {
            **dict(zip(BATCH_KEY, key)),
            "releases": len(releases),
            "released_claims": sum(size for _, size in releases),
            "last_release_run_id": releases[-1][0] if releases else None,
            "open_claim_ids": sorted(open_batches[key]),
            "open_total": sum(amount or 0 for amount in open_batches[key].values()),
        }
        for key, releases in history.items()
    ]
    return list(released.values()), summary
