"""Steps that run in Python on Arrow batches.

Only logic that Spark's built-in expressions cannot state lives here. The module is
pickled by value, so executors need not have this package installed to run it.
"""

from __future__ import annotations

import hashlib
import sys
import uuid

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class AnswerRecord:
    """Answers to page requests, one Parquet file each in a shared folder, kept as they arrive.

    A file appears under its name only when it is whole. `folder` is a URI that every executor
    can reach; the bearer token is not kept."""

    def __init__(self, folder: str):
        from pyarrow import fs

        self.files, self.path = fs.FileSystem.from_uri(folder)
        self.files.create_dir(self.path)

    def _name(self, request: dict, attempt: int) -> str:
        key = "\0".join(str(request[c]) for c in ("account", "entity", "page"))
        return f"{self.path}/{hashlib.sha256(key.encode()).hexdigest()}-{attempt}.parquet"

    def recall(self, request: dict, attempt: int) -> dict | None:
        name = self._name(request, attempt)
        if self.files.get_file_info(name).is_file:
            return pq.read_table(name, filesystem=self.files, partitioning=None).to_pylist()[0]

    def keep(self, row: dict) -> None:
        name = self._name(row, row["attempt"])
        part = f"{self.path}/_{uuid.uuid4().hex}"  # readers skip names that begin like this
        kept = pa.schema([("account", pa.string()), ("entity", pa.string()), ("page", pa.int32()), ("url", pa.string()),
                          ("attempt", pa.int32()), ("fetched_at", pa.timestamp("us")), ("status", pa.int32()),
                          ("content_type", pa.string()), ("body", pa.binary())])
        pq.write_table(pa.Table.from_pylist([{c: row[c] for c in kept.names}], kept), part, filesystem=self.files)
        self.files.move(part, name)


def http_fetch_step(user_agent: str, timeout: float, min_interval: float, attempt: int,
                    record: str | None = None, send=None):
    """GET each request of a partition in order, pausing `min_interval` seconds after each
    page; a connection failure gives a row with NULL status and body. Each response is handed
    on as it arrives, so one body is held at a time.

    With `record`, the URI of a shared folder, every answer is kept there before the next request
    is sent, and a request whose answer is there already is not sent again. `send(url,
    authorization)` may replace the HTTP call; it returns status, content type and body."""
    import datetime as dt
    import http.client
    import time
    import urllib.error
    import urllib.request

    def get(url, authorization):
        headers = {"User-Agent": user_agent, "Accept": "application/json"}
        if authorization is not None:
            headers["Authorization"] = authorization
        req = urllib.request.Request(url, headers=headers, method="GET")
        try:
            try:
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    return resp.status, resp.headers.get("Content-Type"), resp.read()
            except urllib.error.HTTPError as e:
                return e.code, e.headers.get("Content-Type") if e.headers else None, e.read()
        except (OSError, http.client.HTTPException):  # also while a body is being read
            return None, None, None

    def step(batches):
        answers = AnswerRecord(record) if record else None
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                known = answers.recall(rec, attempt) if answers else None
                if known is not None:
                    yield pd.DataFrame([{**rec, **known}])
                    continue
                fetched_at = dt.datetime.now()
                status, ctype, body = (send or get)(rec["url"], rec["authorization"])
                row = {**rec, "attempt": attempt, "fetched_at": fetched_at,
                       "status": status, "content_type": ctype, "body": body}
                if answers and status is not None:
                    answers.keep(row)
                yield pd.DataFrame([row], columns=list(row))
                if min_interval > 0:
                    time.sleep(min_interval)

    return step
