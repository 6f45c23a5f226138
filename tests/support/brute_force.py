"""Row-by-row reference implementations of the file-reading jobs, using the standard library."""

import csv
import hashlib
import io
import json
import math
import re
import zipfile
import zlib
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import dropwhile, pairwise
from statistics import fmean

from loadgate.schemas import METRIC_FIELDS, SAMPLE_FIELDS
from tests.support.frames import read_table_rows

SERVER_ERRORS = ("500", "501", "502", "503")
_EOF_SENTINEL = "end of the file"


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def load_samples_with_runs(data_dir):
    """Return request samples inner-joined to their runs on `run_id`."""
    runs = {run["run_id"]: run for run in read_table_rows(data_dir, "test_runs")}
    samples = read_table_rows(data_dir, "request_samples")
    return [row | runs[row["run_id"]] for row in samples if row["run_id"] in runs]


def load_timed_samples(data_dir):
    samples = load_samples_with_runs(data_dir)
    return [
        row
        for row in samples
        if row["elapsed_ms"] is not None and row["elapsed_ms"] >= 0
    ]


def nearest_rank_percentile(rows, percentile):
    durations = sorted(row["elapsed_ms"] for row in rows)
    return durations[math.ceil(percentile * len(durations) / 100) - 1]


def parse_csv_records(content):
    """Parse CSV content into records, with None in place of a record that has an unclosed quote."""
    text = (content or "").removeprefix("\ufeff")
    *records, last = filter(
        None, csv.reader(io.StringIO(f"{text}\n{_EOF_SENTINEL}", newline=""))
    )
    return records if last == [_EOF_SENTINEL] else [*records, None]


def _record_to_dict(header, record):
    return {name: value or None for name, value in reversed(list(zip(header, record)))}


def _parse_int(text, bits=64):
    limit = 2 ** (bits - 1)
    if text and re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit:
        return int(text)
    return None


def _finite_or_none(number):
    return number if number is not None and math.isfinite(number) else None


def _parse_float(text):
    try:
        return (
            _finite_or_none(float(text))
            if set(text) <= set("0123456789+-.eE ")
            else None
        )
    except (TypeError, ValueError):
        return None


def _parse_percentage(text):
    return _parse_float((text or "").replace("%", ""))


def _parse_sample_value(data_type, text):
    if data_type == "string":
        return text
    if data_type == "boolean":
        return {"true": True, "false": False}.get((text or "").lower())
    number = _parse_int(text, 32 if data_type == "int" else 64)
    if data_type == "timestamp" and number is not None:
        return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=number)
    return number


def log_rows(file):
    header, *records = parse_csv_records(file["content"]) or [None]
    if not {"label", "responseCode"} <= set(header or []):
        return []
    rows = []
    for record_no, record in enumerate(
        (record for record in records if record != header), 1
    ):
        if record and len(record) == len(header):
            raw_values = _record_to_dict(header, record)
            row = {
                "file_id": file["file_id"],
                "run_id": file["run_id"],
                "record_no": record_no,
            }
            for field in SAMPLE_FIELDS:
                row[field.name] = _parse_sample_value(
                    field.type, raw_values.get(field.header)
                )
            rows.append(row)
    return rows


def summary_rows(file):
    header, *records = parse_csv_records(file["content"]) or [None]
    if not {"Label", "90% Line", "Error %"} <= set(header or []):
        return []
    if any(record is None or len(record) != len(header) for record in records):
        return []
    rows = []
    for pos, record in enumerate(records):
        raw_values = _record_to_dict(header, record)
        row = {"file_id": file["file_id"], "run_id": file["run_id"], "row_pos": pos}
        for field in METRIC_FIELDS:
            text = (raw_values.get(field.header) or "").strip(" ")
            row[field.name] = (
                _parse_int(text) if field.type == "bigint" else _parse_float(text)
            )
        rows.append(
            row
            | {
                "label": raw_values["Label"],
                "error_pct": _parse_percentage(raw_values["Error %"]),
            }
        )
    return rows


def _read_valid_files(data_dir, table_name, parse_file):
    """Return one list of parsed rows per valid file, oldest file first."""
    files = sorted(
        read_table_rows(data_dir, table_name),
        key=lambda row: (row["arrived_at"], row["file_id"]),
    )
    return list(filter(None, map(parse_file, files)))


def ingest_sample_logs(data_dir):
    return [
        row
        for rows in _read_valid_files(data_dir, "log_files", log_rows)
        for row in rows
    ]


def ingest_summary_files(data_dir):
    return [
        row
        for rows in _read_valid_files(data_dir, "summary_files", summary_rows)
        for row in rows
    ]


def _apply_corrections(initial_rows, files):
    history = group_rows((row | {"file_id": None} for row in initial_rows), "run_id")
    history.update({(rows[0]["run_id"],): rows for rows in files})
    return [row for rows in history.values() for row in rows]


def upsert_summary_history(data_dir):
    initial_rows = [
        row
        | {
            "error_pct": _parse_percentage(row["error_pct"]),
            "p90_ms": _finite_or_none(row["p90_ms"]),
        }
        for row in read_table_rows(data_dir, "run_summaries")
    ]
    columns = ("run_id", "row_pos", "label", "error_pct", "p90_ms", "file_id")
    history = _apply_corrections(
        initial_rows, _read_valid_files(data_dir, "summary_files", summary_rows)
    )
    return [{name: row[name] for name in columns} for row in history]


def _count_server_errors(rows):
    return sum(row["response_code"] in SERVER_ERRORS for row in rows)


def replace_run_logs(data_dir):
    files = _read_valid_files(data_dir, "log_files", log_rows)
    history = _apply_corrections(read_table_rows(data_dir, "request_samples"), files)
    key_columns = ("run_id", "label", "file_id")
    return [
        dict(
            zip(key_columns, values),
            samples=len(rows),
            errors_5xx=_count_server_errors(rows),
        )
        for values, rows in group_rows(history, *key_columns).items()
    ]


def _evaluate_gate(error_count, previous_p90, current_p90):
    difference = deviation = None
    if previous_p90 is not None and current_p90 is not None:
        difference = previous_p90 - current_p90
        if current_p90:
            deviation = difference / current_p90 * 100
        elif difference:
            deviation = math.copysign(math.inf, difference)
    metrics = {
        "p90_previous": previous_p90,
        "p90_current": current_p90,
        "p90_difference": difference,
        "deviation_pct": deviation,
    }
    passes = error_count == 0 and deviation is not None and deviation >= -10
    rounded = {
        name: round(x * 100) / 100 if _finite_or_none(x) else x
        for name, x in metrics.items()
    }
    return rounded | {"errors_5xx": error_count, "status": "PASS" if passes else "FAIL"}


def compare_delivered_files(data_dir):
    suites = {
        run["run_id"]: run["suite"] for run in read_table_rows(data_dir, "test_runs")
    }
    logs = {
        rows[0]["run_id"]: rows
        for rows in _read_valid_files(data_dir, "log_files", log_rows)
    }
    summaries_by_suite = defaultdict(lambda: [[]])
    for rows in _read_valid_files(data_dir, "summary_files", summary_rows):
        if rows[0]["run_id"] in suites:
            summaries_by_suite[suites[rows[0]["run_id"]]].append(rows)
    result = []
    for suite, (*_, previous, current) in summaries_by_suite.items():
        p90s = [
            {row["label"]: row["p90_ms"] for row in rows}
            for rows in (previous, current)
        ]
        if list(map(len, p90s)) != [len(previous), len(current)]:
            continue
        for (label,), rows in group_rows(
            logs.get(current[0]["run_id"], []), "label"
        ).items():
            ids = {
                "suite": suite,
                "run_id": current[0]["run_id"],
                "current_file_id": current[0]["file_id"],
                "previous_file_id": previous[0]["file_id"] if previous else None,
                "log_file_id": rows[0]["file_id"],
                "label": label,
            }
            result.append(
                ids
                | _evaluate_gate(
                    _count_server_errors(rows), *[p90.get(label) for p90 in p90s]
                )
            )
    return result


def _extract_archive(archive):
    """Return the archive's file contents keyed by name, or an error code."""
    if archive is None or archive["http_status"] != 200:
        return "DOWNLOAD_FAILED"
    try:
        with zipfile.ZipFile(io.BytesIO(archive["content"])) as zip_file:
            files = {info.filename: zip_file.read(info) for info in zip_file.infolist()}
    except (zipfile.BadZipFile, zlib.error):
        return "BAD_ARCHIVE"
    return {name: content for name, content in files.items() if not name.endswith("/")}


def extract_archives(data_dir):
    rows = []
    for archive in read_table_rows(data_dir, "report_archives"):
        files = _extract_archive(archive) or "EMPTY"
        if isinstance(files, str):
            members = [(None, None, None, files)]
        else:
            members = [
                (n, len(c), hashlib.sha256(c).hexdigest(), None)
                for n, c in files.items()
            ]
        columns = ("archive_path", "member", "size_bytes", "sha256", "error")
        rows += [
            dict(zip(columns, (archive["archive_path"], *member))) for member in members
        ]
    return rows


def _parse_metric(data_type, value):
    if type(value) not in (int, float):
        return None
    if data_type == "double":
        return float(value)
    return int(value) if value == int(value) else None


def _parse_archive_summary(archive):
    """Return the summary rows from the archive's `statistics.json`, or an error code."""
    files = _extract_archive(archive)
    if isinstance(files, str):
        return files
    if "statistics.json" not in files:
        return "NO_STATISTICS"
    try:
        entries = json.loads(files["statistics.json"].decode()).items()
        rows = [
            {"row_pos": pos, "label": label}
            | {
                f.name: _parse_metric(f.type, metrics.get(f.json_name))
                for f in METRIC_FIELDS
            }
            for pos, (label, metrics) in enumerate(
                sorted(entries, key=lambda e: e[0] == "Total")
            )
        ]
    except (ValueError, AttributeError):
        return "BAD_STATISTICS"
    return rows or "BAD_STATISTICS"


def summaries_from_archives(data_dir):
    null_row = dict.fromkeys(
        ["problem", "row_pos", "is_total", "label"] + [f.name for f in METRIC_FIELDS]
    )
    rows = []
    for archive in read_table_rows(data_dir, "report_archives"):
        rows_or_error, base_row = _parse_archive_summary(archive), null_row | {
            "archive_path": archive["archive_path"]
        }
        if isinstance(rows_or_error, str):
            rows.append(base_row | {"problem": rows_or_error})
        else:
            rows += [
                base_row | row | {"is_total": row["label"] == "Total"}
                for row in rows_or_error
            ]
    return rows


def _resolve_listing_summary(listing, archives):
    """Return the report artifact's ID (or None) and either its summary rows or an error code."""
    if listing["http_status"] != 200:
        return None, "LISTING_FAILED"
    try:
        artifacts = json.loads(listing["body"])["artifacts"]
    except (ValueError, TypeError, KeyError):
        return None, "LISTING_INVALID"
    if not isinstance(artifacts, list):
        return None, "LISTING_INVALID"
    entries = (entry for entry in artifacts if isinstance(entry, dict))
    artifact_id = next(
        (e.get("id") for e in entries if e.get("name") == "jmeter-html-reports"), None
    )
    if type(artifact_id) is not int:
        return None, "NO_ARTIFACT"
    return artifact_id, _parse_archive_summary(
        archives.get(f"artifacts/{artifact_id}/zip")
    )


def _iter_listing_summaries(data_dir):
    archives = {
        row["archive_path"]: row for row in read_table_rows(data_dir, "report_archives")
    }
    for listing in read_table_rows(data_dir, "artifact_listings"):
        ids = {"listing_id": listing["listing_id"], "run_id": listing["run_id"]}
        yield ids, listing["fetched_at"], *_resolve_listing_summary(listing, archives)


def publish_outcomes(data_dir):
    rows = []
    for ids, _, artifact_id, rows_or_error in _iter_listing_summaries(data_dir):
        outcome, label_count = (
            (rows_or_error, None)
            if isinstance(rows_or_error, str)
            else ("OK", len(rows_or_error))
        )
        rows.append(
            ids
            | {"artifact_id": artifact_id, "outcome": outcome, "labels": label_count}
        )
    return rows


def publish_run_summaries(data_dir):
    return [
        ids
        | row
        | {
            "object_key": f"Performance_test/{ids['listing_id']}_{fetched_at:%Y%m%d%H%M%S}.csv"
        }
        for ids, fetched_at, _, rows_or_error in _iter_listing_summaries(data_dir)
        if not isinstance(rows_or_error, str)
        for row in rows_or_error
    ]


def _read_log_records(data_dir):
    """Yield each numbered record of each run's log, paired with the number of lines it spans."""
    for (run_id,), rows in group_rows(
        read_table_rows(data_dir, "log_lines"), "run_id"
    ).items():
        rows.sort(key=lambda row: row["line_no"])
        lines = [f"{row['line'] or ''}\n" for row in rows]
        reader = csv.reader(
            [lines[0].removeprefix("\ufeff"), *lines[1:], _EOF_SENTINEL]
        )
        header, lines_read, record_no = None, 0, 0
        for fields in reader:
            start_index = lines_read
            lines_read = reader.line_num
            header = header or fields
            if start_index == len(lines) or fields in ([], header):
                continue
            if not {"label", "responseCode"} <= set(header):
                break
            record_no += 1
            error = "FIELD_COUNT" if len(fields) != len(header) else None
            error = "UNCLOSED_QUOTE" if lines_read > len(lines) else error
            raw_values = {} if error else _record_to_dict(header, fields)
            row = {
                "run_id": run_id,
                "record_no": record_no,
                "line_no": rows[start_index]["line_no"],
            }
            row |= {
                f.name: _parse_sample_value(f.type, raw_values.get(f.header))
                for f in SAMPLE_FIELDS
            }
            yield row | {"problem": error}, lines_read - start_index


def ingest_log_lines(data_dir):
    return [row for row, _ in _read_log_records(data_dir)]


def _build_report(samples, previous, current, force_fail=False):
    """Yield one report row per label, comparing the previous and current summary rows.

    `samples` must be in log order.
    """
    p90s = [
        {row["label"]: row["p90_ms"] for row in rows} for rows in (previous, current)
    ]
    if list(map(len, p90s)) != [len(previous), len(current)]:
        return
    error_pct = current[-1]["error_pct"] if current else None
    passes = (
        error_pct is not None
        and error_pct <= 1
        and _count_server_errors(samples) <= 1
        and not force_fail
    )
    verdict = ("PASS", "00FF00") if passes else ("FAIL", "FF0000")
    for index, ((label,), rows) in enumerate(group_rows(samples, "label").items()):
        row = _evaluate_gate(
            _count_server_errors(rows), *[p90.get(label) for p90 in p90s]
        )
        deviation = row["deviation_pct"]
        band = (None, None)
        if deviation is not None:
            bands = [("GREEN", "00FF00"), ("AMBER", "FFBF00"), ("RED", "FF0000")]
            band = bands[(deviation < 0) + (deviation < -10)]
        styles = zip(("band", "fill", "run_verdict", "verdict_fill"), band + verdict)
        yield row | dict(styles, row_index=index, label=label)


def compare_folder(data_dir):
    suites = {
        run["run_id"]: run["suite"] for run in read_table_rows(data_dir, "test_runs")
    }
    files = [
        file
        | {
            "suite": suites.get(file["run_id"]),
            "key": "{run_id}_{file_id}.csv".format(**file),
        }
        for file in read_table_rows(data_dir, "summary_files")
    ]
    files.sort(
        key=lambda file: (-math.floor(file["arrived_at"].timestamp()), file["key"])
    )
    files_by_suite = group_rows(files, "suite")
    result = []
    logs = group_rows(
        (
            row | {"lines": line_count}
            for row, line_count in _read_log_records(data_dir)
        ),
        "run_id",
    )
    for run_id, suite in suites.items():
        current_and_older = dropwhile(
            lambda file: file["run_id"] != run_id, files_by_suite[suite,]
        )
        current, previous, *_ = [*current_and_older, None, None]
        malformed_rows = [row for row in logs[run_id,] if row["problem"]]
        rows = _build_report(
            [row for row in logs[run_id,] if not row["problem"]],
            *[summary_rows(file) if file else [] for file in (previous, current)],
            any(
                row["lines"] > 1 or row["problem"] == "UNCLOSED_QUOTE"
                for row in malformed_rows
            ),
        )
        ids = {
            "suite": suite,
            "run_id": run_id,
            "current_key": current and current["key"],
        }
        result += [
            ids | {"previous_key": previous and previous["key"]} | row for row in rows
        ]
    return result


def publish_and_gate_releases(data_dir):
    suites = {
        run["run_id"]: run["suite"] for run in read_table_rows(data_dir, "test_runs")
    }
    samples = sorted(
        read_table_rows(data_dir, "request_samples"), key=lambda row: row["sample_seq"]
    )
    published_rows = [
        row | {"label": row["label"] or None} for row in publish_run_summaries(data_dir)
    ]
    published_rows.sort(
        key=lambda row: (-int(row["object_key"][-18:-4]), row["object_key"])
    )
    logs = group_rows(samples, "run_id")
    files_by_suite = defaultdict(list)
    result = []
    for rows in group_rows(published_rows, "object_key").values():
        if rows[0]["run_id"] in suites:
            files_by_suite[suites[rows[0]["run_id"]]].append(rows)
    for suite, files in files_by_suite.items():
        current, previous, *_ = [*files, []]
        ids = {
            "suite": suite,
            "published": len(files),
            "current_key": current[0]["object_key"],
            "run_id": current[0]["run_id"],
            "previous_key": previous[0]["object_key"] if previous else None,
            "previous_run_id": previous[0]["run_id"] if previous else None,
        }
        result += [
            ids | row for row in _build_report(logs[ids["run_id"],], previous, current)
        ]
    return result


def find_optimal_segmentation(values):
    """Return the optimal segment end indices by trying every first segment of every suffix."""

    @cache
    def solve_suffix(start):
        if start == len(values):
            return 0, ()
        candidates = []
        for end in [*range(start + 3, len(values) - 2), len(values)]:
            mean, (suffix_cost, ends) = fmean(values[start:end]), solve_suffix(end)
            squared_error = sum((value - mean) ** 2 for value in values[start:end])
            candidates.append((0.1 + squared_error + suffix_cost, (end, *ends)))
        tied = [
            candidate
            for candidate in candidates
            if candidate[0] <= min(candidates)[0] + 1e-9
        ]
        return min(tied, key=lambda candidate: (len(candidate[1]), candidate[1]))

    return list(solve_suffix(0)[1])


def latency_change_points(data_dir):
    runs = {run["run_id"]: run for run in read_table_rows(data_dir, "test_runs")}
    rows = sorted(
        read_table_rows(data_dir, "run_summaries"), key=lambda row: row["row_pos"]
    )
    points = [
        first | runs[first["run_id"]]
        for first, *_ in group_rows(rows, "run_id", "label").values()
        if first["run_id"] in runs and (_finite_or_none(first["p90_ms"]) or 0) > 0
    ]
    points.sort(key=lambda point: (point["started_at"], point["run_id"]))
    result = []
    for (suite, label), series in group_rows(points, "suite", "label").items():
        log_p90s = [math.log(point["p90_ms"]) for point in series]
        level = None
        for segment_no, (start, end) in enumerate(
            pairwise([0, *find_optimal_segmentation(log_p90s)]), 1
        ):
            previous_level = level
            level = math.exp(fmean(log_p90s[start:end]))
            result.append(
                {
                    "suite": suite,
                    "label": label,
                    "segment_no": segment_no,
                    "runs": end - start,
                }
                | {"first_run_id": series[start]["run_id"]}
                | {"last_run_id": series[end - 1]["run_id"]}
                | {
                    "level_ms": level,
                    "level_ratio": previous_level and level / previous_level,
                }
            )
    return result
