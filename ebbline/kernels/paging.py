"""Request pages of the order API from inside a task."""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa

Response = tuple[int | None, str | None]
Transport = Callable[[str, Mapping[str, str], float], Response]

_RESPONSE_SCHEMA = pa.schema(
    [
        ("page_no", pa.int32()),
        ("http_status", pa.int32()),
        ("response_body", pa.string()),
    ]
)


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> Response:
    """The status and body of a GET request; both are None if no answer came."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        # A redirect may lead to another host, which must not see the token.
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


def fetch_pages(
    batches: Iterable[pa.RecordBatch],
    url: str,
    headers: Mapping[str, str],
    timeout: float,
    retry_waits: tuple[float, ...],
    transport: Transport,
) -> Iterator[pa.RecordBatch]:
    """Request each ``page_no``, trying again after timeouts, throttling and server errors."""
    for batch in batches:
        for page in batch["page_no"].to_pylist():
            for wait in (0, *retry_waits):
                time.sleep(wait)
                status, body = transport(f"{url}&page={page}", headers, timeout)
                if status is not None and status != 429 and status < 500:
                    break
            yield pa.record_batch([[page], [status], [body]], schema=_RESPONSE_SCHEMA)
