"""Senders for a `Gateway`: an HTTP client, and offline stubs for dry runs that make no external calls."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib import request as http
from urllib.error import HTTPError
from urllib.parse import quote, urlencode, urljoin

from ledgerflow.functions.text import WHITE_SPACE
from ledgerflow.operators.delivery import Request

# The form field in which the workflow system expects a collection request.
FORM_FIELD = "datajson"


@dataclass(frozen=True)
class HttpSender:
    """Sends collection requests as form POSTs to `url`, and notices as GETs to addresses relative to it."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, request: Request) -> tuple[int, str]:
        headers = {**self.headers, "Idempotency-Key": request.key}
        if request.channel == "collection":
            http_request = http.Request(
                self.url,
                urlencode({FORM_FIELD: request.content or ""}).encode(),
                headers,
            )
        else:
            http_request = http.Request(
                urljoin(self.url, quote(request.content, safe="/:?=&%")),
                headers=headers,
            )
        try:
            response = http.urlopen(http_request, timeout=float(self.timeout_seconds))
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(errors="replace")


def rehearse_collection(request: Request) -> tuple[int, str]:
    """Simulate a collection call, accepting any deposit with the bank serial number the receiver needs to record it."""
    if not json.loads(request.content)["data"][0]["mainTable"]["jylsh"].strip(
        WHITE_SPACE
    ):
        raise ValueError("no bank serial")
    return 200, '{"code":"200"}'


def rehearse_notice(request: Request) -> tuple[int, str]:
    """Simulate a notice call, accepting any numeric workflow id; non-numeric ids cannot exist."""
    return 200, (
        '{"code":"200"}'
        if re.fullmatch("[0-9]+", request.log_key)
        else '{"code":"404"}'
    )


def rehearse_resend(request: Request) -> tuple[int, str]:
    """Simulate a resend, accepting any logged request that is not truncated, i.e. ends with its header's closing braces."""
    if not (request.content or "").strip(WHITE_SPACE):
        raise ValueError("empty request")
    return (
        (200, '{"status":"1"}')
        if request.content.endswith("}}")
        else (400, '{"status":"0"}')
    )
