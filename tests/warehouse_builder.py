"""Builds a small sampler-state folder from hand-written snapshot lines.

Everything written here is made up for the tests: three short snapshots of a
toy corpus and a few deliberately malformed lines.
"""

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 8, 0, tzinfo=UTC)

HEADER = "#doc source pos typeindex type topic"

# Two draws over one corpus and a ragged third one (drops document 1 and
# topic 1, adds a document, a topic and a token, respells token 1).
Z0 = [HEADER, "0 NA 0 0 tax 0", "0 NA 1 1 law 0", "0 NA 2 0 tax 0", "0 NA 3 2 war 1", "1 NA 0 2 war 1",
      "1 NA 1 1 law 1"]
Z1 = [HEADER, "0 NA 0 0 tax 0", "0 NA 1 1 law 1", "0 NA 2 0 tax 1", "0 NA 3 2 war 1", "1 NA 0 2 war 1",
      "1 NA 1 1 law 1"]
Z2 = [HEADER, "0 NA 0 1 LAW 0", "0 NA 1 3 sea 0", "2 NA 0 3 sea 2"]

SCHEMAS = {
    "state_tokens": pa.schema([("file_id", pa.int64()), ("line_no", pa.int64()), ("doc", pa.int64()),
                               ("source", pa.string()), ("pos", pa.int64()), ("typeindex", pa.int64()),
                               ("type", pa.string()), ("topic", pa.int32()),
                               ("loaded_at", pa.timestamp("us", tz="UTC"))]),
    "state_lines": pa.schema([("file_id", pa.int64()), ("line_no", pa.int64()), ("line", pa.string()),
                              ("received_at", pa.timestamp("us", tz="UTC"))]),
    "state_files": pa.schema([("file_id", pa.int64()), ("run_id", pa.int64()), ("iteration", pa.int32()),
                              ("path", pa.string()), ("codec", pa.string()),
                              ("written_at", pa.timestamp("us", tz="UTC"))]),
    "runs": pa.schema([("run_id", pa.int64()), ("corpus", pa.string()), ("n_topics", pa.int32()),
                       ("alpha_sum", pa.float64()), ("beta", pa.float64()), ("n_iterations", pa.int32()),
                       ("started_at", pa.timestamp("us", tz="UTC")), ("notes", pa.string())]),
    "bundle_inputs": pa.schema([("bundle_id", pa.int64()), ("position", pa.int32()), ("file_id", pa.int64())]),
    "token_dictionary": pa.schema([("token_id", pa.int64()), ("token", pa.string()), ("dfs", pa.int32())]),
}


def write_folder(files, bundles, n_topics=3, loaded=None, dictionary=None):
    """``files``: {file_id: (lines, codec, path[, first line number])};
    ``bundles``: {bundle_id: [file_id, ...]};
    ``loaded``: optional state_tokens rows as dicts.  Returns the folder."""
    folder = tempfile.mkdtemp(prefix="warehouse-")
    lines, state_files = [], []
    for file_id, (text, codec, path, *first) in files.items():
        state_files.append({"file_id": file_id, "run_id": 1, "iteration": 100 + file_id, "path": path,
                            "codec": codec, "written_at": T0})
        for i, line in enumerate(text, first[0] if first else 0):
            lines.append({"file_id": file_id, "line_no": i, "line": line,
                          "received_at": T0 + dt.timedelta(seconds=i)})
    tables = {
        "state_lines": lines,
        "state_files": state_files,
        "runs": [{"run_id": 1, "corpus": "toy", "n_topics": n_topics, "alpha_sum": 1.0, "beta": 0.1,
                  "n_iterations": 10, "started_at": T0, "notes": None}],
        "bundle_inputs": [{"bundle_id": b, "position": i, "file_id": f}
                          for b, fs in bundles.items() for i, f in enumerate(fs)],
        "state_tokens": loaded or [],
        "token_dictionary": dictionary or [],
    }
    for name, rows in tables.items():
        frame = pd.DataFrame(rows, columns=SCHEMAS[name].names)
        table = pa.Table.from_pandas(frame, schema=SCHEMAS[name], preserve_index=False)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def golden_folder(order=(0, 1, 2), extra_files=None, bundles=None):
    files = {0: (Z0, "none", "runs/toy/z_0"), 1: (Z1, "none", "runs/toy/z_1"), 2: (Z2, "none", "runs/toy/z_2")}
    files.update(extra_files or {})
    return write_folder(files, bundles or {1: list(order)})
