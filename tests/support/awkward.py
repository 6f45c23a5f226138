"""Generate a small, schema-valid edge-case dataset covering every input table.

All data is synthetic, including the corrupt files and responses. The data is skewed: a single run,
suite, bucket, wait or duplicated row accounts for about a third of its table. Low-cardinality values
make ties and exact boundary values common, and every nullable column contains some nulls.
"""

import csv
import io
import json
import random
import zipfile

import pyarrow.parquet as pq

from loadgate.schemas import METRIC_FIELDS, SAMPLE_FIELDS, SUMMARY_FIELDS, TABLE_SCHEMAS
from loadgate.sources.artifacts import REPORT_ARTIFACT
from tests.support.frames import to_arrow_table, at

NAN, INF = float("nan"), float("inf")
RUN_IDS = range(1, 91)
COMMON_LABELS = ["home", "search", "pay", "Home "]
EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "Total",
    "NA",
    "null",
    'a,"b"',
    "x\r\ny",
    "é",
    "e\u0301",
    "～",
    "😀",
]
RESPONSE_CODES = [
    "500",
    "501",
    "502",
    "503",
    "504",
    " 500",
    "500.0",
    "500\n",
    "404",
    "Non HTTP response code",
]
URLS = [
    "https://a.test/items/1/22?q=/3",
    "HTTP://A.test:80",
    "https://a.test?x#/y",
    "https://a.test/items/7/8\n",
    "http:///1x//2/",
    "ftp://a.test/",
    "null",
    "",
]
MESSAGES = [
    "took 12ms",
    "took 7ms\r\n at x",
    "id a1b2 gone",
    "\nsecond line",
    "Größe 5",
    "",
]
FOLDERS = ["Performance_test/"] * 4 + [
    "Performance_test/old/",
    "Performance_test//",
    "a%/",
    "/",
    "",
]
MALFORMED_JSON = [
    None,
    "",
    "<html>",
    "[]",
    "7",
    "null",
    "{}",
    '{"a": {',
    '{"a": {}} x',
    "{'a': {}}",
]
# Valid JSON whose first key ends in a lone surrogate.
LONE_SURROGATE_JSON = r'{"a\ud83d": {}, "a?": {}}'


def zipped(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


class _TableGenerator(random.Random):
    """Seeded row generator with one method per table, named after that table."""

    def __init__(self, seed):
        super().__init__(seed)
        self.starts = {
            run_id: at(self.choice([0, 0, 60, 100.5, 43_150]), days=self.randint(-3, 3))
            for run_id in RUN_IDS
        }

    def sometimes(self, default, edge_cases=(None,), share=0.08):
        return self.choice(edge_cases) if self.random() < share else default

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def label(self):
        return self.sometimes(self.skewed(COMMON_LABELS), EDGE_CASE_LABELS, 0.15)

    def moment(self):
        return at(
            self.choice([0, 0, 0.000001, 1.5, 300, 3600]), days=self.randint(-2, 2)
        )

    def test_runs(self):
        for run_id in RUN_IDS[:-4]:
            yield {
                "run_id": run_id,
                "suite": self.skewed(["big", "a b/c", "", "～", "😀", "_x"]),
                "started_at": self.starts[run_id],
                "release_tag": self.sometimes(f"v{run_id}"),
                "target_host": self.sometimes(self.skewed(["h1", "H1"])),
                "users": self.choice([None, 0, 3, 5]),
                "rampup_s": self.choice([None, 0, 5]),
                "duration_s": self.sometimes(
                    self.choice([None, 60, 100, 4000]), [0, -5]
                ),
            }

    def request(self, run_id, seq):
        offset = self.sometimes(
            self.randrange(-2, 300) / 2, [-3600, 3600, 20.000001, 86400]
        )
        elapsed = self.sometimes(self.randrange(1, 40) * 50, [0, -7, 1501, 400_000])
        nullable_fields = {
            "ts": self.starts[run_id] + (at(offset) - at()),
            "elapsed_ms": elapsed,
            "label": self.label(),
            "response_code": self.sometimes(
                "200", RESPONSE_CODES, 0.3 if run_id % 3 == 1 else 0.01
            ),
            "response_message": self.choice(["OK", "Bad", "～", "😀"]),
            "thread_name": self.skewed(["t1", "t2", "T2", ""]),
            "success": self.random() > (0.2 if run_id % 2 else 0.005),
            "failure_message": self.choice(MESSAGES),
            "bytes": self.choice([0, 100, 2**40]),
            "sent_bytes": self.randrange(500),
            "all_threads": self.randrange(6),
            "url": self.choice(URLS),
            "latency_ms": self.choice([elapsed, elapsed // 2, 100]),
            "connect_ms": self.choice([0, 50, elapsed // 2, -1]),
        }
        with_nulls = {
            name: self.sometimes(value, share=0.03)
            for name, value in nullable_fields.items()
        }
        return {"run_id": run_id, "sample_seq": seq, **with_nulls}

    def request_samples(self):
        rows = []
        for run_id in RUN_IDS:
            num_samples = 4000 if run_id == 1 else self.choice([0, 1, 2, 30, 90, 120])
            seqs = self.sample(
                range(-100, self.choice([num_samples, 400_000])), num_samples
            )
            rows += [self.request(run_id, seq) for seq in seqs]
        return rows + self.choices(rows, k=300) + rows[4100:4101] * 4000

    def run_summaries(self):
        for run_id in self.sample(RUN_IDS, 84):
            labels = self.sample(COMMON_LABELS, 4) + self.sample(
                EDGE_CASE_LABELS[:3], 1
            )
            labels += self.sample(EDGE_CASE_LABELS[-3:], 2) + self.sometimes(
                ["Total"], [[], ["TOTAL"]]
            )
            labels += self.sometimes(
                [], [["Total"], ["home"], [None, None], ["last"]], 0.15
            )
            for pos, label in enumerate(labels):
                row = {"run_id": run_id, "row_pos": pos * 2, "label": label}
                for field in METRIC_FIELDS[3:]:
                    typical_value = self.choice(
                        [81.0, 90.0, 95.125, 100.0, 105.005, 111.0, 112.0, 150.0]
                    )
                    row[field.name] = self.sometimes(
                        typical_value, [None, 0.0, -3.0, NAN, INF, -INF]
                    )
                edge_case_rates = [
                    None,
                    "",
                    "n/a",
                    "NaN",
                    "0,4%",
                    "1d",
                    "101",
                    "-1",
                    "%1e0%",
                    "1e999",
                ]
                yield row | {
                    "samples": self.sometimes(self.choice([1, 10, 11, 70]), share=0.02),
                    "error_count": self.sometimes(self.randrange(3)),
                    "error_pct": self.sometimes(
                        self.choice(["0.5", " 1.00 %", "1.01%"]), edge_case_rates
                    ),
                }

    def store_objects(self):
        for index in range(240):
            name = self.choice(["x", "X", "～", "😀", "y\n"])
            yield {
                "bucket": self.skewed(
                    ["shared", "../up", "", *[f"b{n}" for n in range(30)]]
                ),
                "object_key": f"{self.choice(FOLDERS)}{name}{index}{self.sometimes('.csv', '/')}",
                "last_modified": self.moment(),
                "size_bytes": self.choice([0, 7, 2**40]),
                "run_id": self.sometimes(self.choice(RUN_IDS), share=0.3),
            }

    def csv_text(self, fields, make_value, num_records, corruption_rate):
        headers = [field.header for field in fields if self.random() > 0.04] + ["extra"]
        headers += self.sometimes([], [headers[:3]])
        self.shuffle(headers)
        buffer = io.StringIO()
        line_end = self.choice(["\n", "\r\n"])
        for index in range(num_records + 1):
            row = [make_value(header) for header in headers] if index else headers
            row = self.sometimes(row, [row[1:], [*row, "x"], headers], corruption_rate)
            quoting = self.sometimes(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL], 0.3)
            csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerow(row)
            buffer.write(self.sometimes("", [line_end]))
        content = self.sometimes("", ["\ufeff"]) + buffer.getvalue()
        return self.sometimes(
            content, [None, "", "\ufeff", content[:-9], content + '1,"cut\noff'], 0.2
        )

    def log_value(self, header):
        if header == "label":
            return self.label()
        if header == "responseCode":
            return self.choice(["200", *RESPONSE_CODES])
        edge_cases = [
            "",
            "TRUE",
            "false",
            " 1",
            "+1",
            "1.0",
            "-0",
            "007",
            "3000000000",
            "9" * 20,
            '\\"#',
        ]
        return self.sometimes(self.randrange(-5, 10**6), edge_cases, 0.4)

    def deliveries(self, id_column, content_column, make_content):
        for index in range(70):
            run_id = self.skewed(RUN_IDS[::3])
            yield {id_column: index, "run_id": run_id, "arrived_at": self.moment()} | {
                content_column: make_content()
            }

    def log_files(self):
        def make_log():
            return self.csv_text(
                SAMPLE_FIELDS, self.log_value, self.choice([0, 1, 25, 25]), 0.1
            )

        return self.deliveries("file_id", "content", make_log)

    def log_lines(self):
        misquoted_lines = ['5" disk,"a"b""c', '"opened', 'closed",x']
        for run_id in RUN_IDS[::3]:
            num_records = 600 if run_id == 1 else self.choice([0, 1, 25, 25])
            log = self.csv_text(SAMPLE_FIELDS, self.log_value, num_records, 0.1) or ""
            lines = [
                self.sometimes(line or None, misquoted_lines, 0.01)
                for line in log.split("\n")
            ]
            line_numbers = sorted(self.sample(range(-100, 10**6), len(lines)))
            for line_no, line in zip(line_numbers, lines):
                yield {"run_id": run_id, "line_no": line_no, "line": line}

    def summary_files(self):
        def make_value(header):
            if header == "Label":
                return self.choice(COMMON_LABELS + EDGE_CASE_LABELS)
            edge_cases = [
                "",
                " 7 ",
                "1.",
                ".5",
                "+2.5",
                "1e2",
                "1e999",
                "NaN",
                "0.5 %",
                "1,5",
                "0x10",
                "1d",
            ]
            return self.sometimes(self.choice([0, 90, 100, 112]), edge_cases, 0.3)

        def make_summary():
            return self.csv_text(SUMMARY_FIELDS, make_value, self.randrange(5), 0.03)

        return self.deliveries("file_id", "content", make_summary)

    def statistics(self):
        def make_entry():
            edge_cases = [None, "12", 12.5, 12.0, 1e2, True, [1], {"a": 1}, -0.25]
            metrics = {
                field.json_name: self.sometimes(
                    self.choice([0, 1, 90, 100, 112]), edge_cases
                )
                for field in METRIC_FIELDS
                if self.random() > 0.02
            }
            return self.sometimes(metrics, [{}, None, 2, "{}", [{}]], 0.04)

        labels = [self.label() or "" for _ in range(self.randint(1, 6))]
        labels.insert(
            self.randrange(len(labels)), self.sometimes("Total", ["total"], 0.2)
        )
        pairs = [
            f"{json.dumps(label, ensure_ascii=self.random() < 0.5)} :\n{json.dumps(make_entry())}"
            for label in labels
        ]
        return self.sometimes(" {" + ",".join(pairs) + "}\n", MALFORMED_JSON, 0.2)

    def statistics_docs(self):
        return self.deliveries("doc_id", "body", self.statistics)

    def response(self, key, entries):
        items = [self.sometimes(entry, [None, 3, "x", {}], 0.05) for entry in entries]
        body = json.dumps({key: self.sometimes(items, [None, "[{}]", {"id": 1}], 0.03)})
        return {
            "http_status": self.sometimes(200, [None, 500], 0.04),
            "body": self.sometimes(
                body, [*MALFORMED_JSON, body[:-1], body + "]"], 0.04
            ),
        }

    def artifact_listings(self):
        for listing_id in range(120):
            artifacts = [
                {
                    "id": self.sometimes(
                        self.skewed(range(2**40, 2**40 + 45)), [None, "1", 1.5]
                    ),
                    "name": self.sometimes(
                        REPORT_ARTIFACT, [None, 5, f"{REPORT_ARTIFACT} "], 0.5
                    ),
                    "size_in_bytes": self.sometimes(
                        self.randrange(9), [None, "4", 2**70]
                    ),
                    "expired": self.sometimes(self.random() < 0.5, [None, "true", 1]),
                }
                for _ in range(self.randrange(6))
            ]
            listing = {"listing_id": listing_id, "run_id": self.randint(1, 95)}
            yield listing | {"fetched_at": self.moment()} | self.response(
                "artifacts", artifacts
            )

    def report_archives(self):
        for artifact_id in [*range(2**40, 2**40 + 40), f"0{2**40 + 41}"]:
            valid_archive = zipped(
                ("index.html", "page"),
                ("d/", ""),
                ("statistics.json", self.statistics() or ""),
            )
            invalid_archives = [
                None,
                b"no zip",
                valid_archive[:-30],
                valid_archive.replace(b"page", b"pagE"),
                zipped(),
                zipped(("d/statistics.json", '{"a": {}}')),
                zipped(("statistics.json", b'{"\xff": {}}')),
            ]
            yield {
                "archive_path": f"artifacts/{artifact_id}/zip",
                "fetched_at": self.moment(),
                "http_status": self.sometimes(200, [None, 410]),
                "content": self.sometimes(valid_archive, invalid_archives, 0.35),
            }

    def runner(self):
        labels = [
            {"name": self.sometimes("perf", ["Perf", "x", None, 1], 0.3)}
            for _ in range(2)
        ]
        return {
            "id": self.sometimes(self.skewed(range(5)), [None, "1"]),
            "name": self.sometimes("runner", [None, 1]),
            "status": self.sometimes(
                "busy", ["idle", "idle", "offline", "Idle", None, 0], 0.25
            ),
            "labels": self.sometimes(labels, [None, [], ["perf"], "perf"]),
        }

    def runner_polls(self):
        rows = [
            {
                "wait_id": wait_id,
                "poll_no": poll_no,
                "polled_at": at(minutes=20 * self.randrange(300)),
            }
            | self.response(
                "runners", [self.runner() for _ in range(self.choice([0, 2, 3, 3, 4]))]
            )
            for wait_id in range(60)
            for poll_no in self.sample(
                range(1, 20_000), self.randint(1, 5) if wait_id else 90
            )
        ]
        return rows + self.choices(rows, k=30)


def write_edge_case_tables(output_dir, seed=7):
    generator = _TableGenerator(seed)
    for name in TABLE_SCHEMAS:
        rows = list(getattr(generator, name)())
        generator.shuffle(rows)
        pq.write_table(to_arrow_table(name, rows), f"{output_dir}/{name}.parquet")


def write_lone_surrogate_tables(output_dir):
    """Write one row based on `LONE_SURROGATE_JSON` to each table that holds JSON; the rest are empty."""
    body = LONE_SURROGATE_JSON
    fetch_metadata = {"fetched_at": at(), "http_status": 200}
    listing_body = (
        f'{body[:-1]}, "artifacts": [{{"id": 1, "name": "{REPORT_ARTIFACT}"}}]}}'
    )
    poll_body = f'{body[:-1]}, "runners": [{{"id": 1, "status": "idle"}}]}}'
    archive = {
        "archive_path": "artifacts/1/zip",
        "content": zipped(("statistics.json", body)),
    }
    row_by_table = {
        "statistics_docs": {"doc_id": 1, "run_id": 1, "arrived_at": at(), "body": body},
        "artifact_listings": {"listing_id": 1, "run_id": 1, "body": listing_body}
        | fetch_metadata,
        "report_archives": archive | fetch_metadata,
        "runner_polls": {
            "wait_id": 1,
            "poll_no": 1,
            "polled_at": at(),
            "body": poll_body,
        }
        | fetch_metadata,
    }
    for name in TABLE_SCHEMAS:
        table = to_arrow_table(
            name, [row_by_table[name]] if name in row_by_table else []
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")
