"""Tests for directory page parsing, geocoder response parsing and the downstream facility jobs.

The pages and responses are synthetic, and many are intentionally malformed.
"""

import json
import math
from collections import Counter
from datetime import datetime
from html.parser import HTMLParser

from dwellscope.jobs.facilities import (
    directory_coverage_by_area,
    geocode_facility_directory,
)
from dwellscope.plans.cleaning import load_corrected_listings
from dwellscope.plans.directory import (
    extract_entry_names,
    extract_facility_names,
    get_latest_geocodes,
)
from dwellscope.sources.schemas import INPUT_SCHEMAS
from tests import brute_force
from tests.comparison import read_csv_folder

ENTRY_START_TAG = '<span class="app_ment">'
PAGES = {
    f"{ENTRY_START_TAG}A<br>street</span>{ENTRY_START_TAG}B</span> after": ["A", "B"],
    "<SPAN id=x CLASS = 'app_ment' title='a > b'>Upper<BR/>street</SPAN>": ["Upper"],
    f'{ENTRY_START_TAG}<a title="<br>"><b>In</b>ner</a>\n  two&nbsp; <br class="x">': [
        "Inner two"
    ],
    f"{ENTRY_START_TAG}&amp;amp; &lt;b&gt; &#39;&#xE9;&Eacute; 1 < 2</span>": [
        "&amp; <b> 'éÉ 1 < 2"
    ],
    f"<!-- {ENTRY_START_TAG}Closed</span> -->{ENTRY_START_TAG}Op<!-- <br> -->en</span><!-- {ENTRY_START_TAG}Cut": [
        "Open"
    ],
    f"<script>'{ENTRY_START_TAG}Code</span>'</script>{ENTRY_START_TAG}<brand>Real</brand>": [
        "Real"
    ],
    f"{ENTRY_START_TAG} </span>{ENTRY_START_TAG}<br>street</span>{ENTRY_START_TAG}Third": [
        "Third"
    ],
    f"{ENTRY_START_TAG}Unclosed {ENTRY_START_TAG}Next</span>": [
        "Unclosed Next",
        "Next",
    ],
    '<span class="app_ment promo">A</span><span class="APP_MENT">B</span>': [],
    '<span data-class="app_ment">A</span><div class="app_ment">B</div>': [],
    """<span title=' class="app_ment"'>A</span><spans class="app_ment">B</spans>""": [],
    f"{ENTRY_START_TAG}{'<i>x</i>' * 50_000}": ["x" * 50_000],
    "": [],
    None: [],
}


def make_geocode_response(*points) -> str:
    return json.dumps(
        {"results": [{"LATITUDE": lat, "LONGITUDE": lng} for lat, lng in points]}
    )


OLDER = (1.0, 2.0, "found")
MISSED = (None, None, "not_found")
NEWER_RESPONSES = {
    make_geocode_response(("3", " 4.5 "), ("5", "6")): (3.0, 4.5, "found"),
    make_geocode_response((3, 4.5)): (3.0, 4.5, "found"),
    make_geocode_response(): MISSED,
    make_geocode_response(("NIL", "4"), ("5", "6")): MISSED,
    make_geocode_response(("90", "4")): MISSED,
    '{"results": [7]}': MISSED,
    make_geocode_response(("3", "4"))[:-1]: OLDER,
    make_geocode_response(("3", "4")) + "]": OLDER,
    f"[{make_geocode_response(('3', '4'))}]": OLDER,
    "{'results': []}": OLDER,
    '{"results": null}': OLDER,
    '{"error": "busy"}': OLDER,
    "<h1>Bad gateway</h1>": OLDER,
    None: OLDER,
}


class EntryParser(HTMLParser):
    """Reference parser that extracts directory entries using the standard library."""

    def __init__(self, html: str):
        super().__init__()
        self.lines, self.is_open = [], False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.is_open &= tag != "br"
        if tag == "span" and dict(attrs).get("class") == "app_ment":
            self.lines.append("")
            self.is_open = True

    def handle_endtag(self, tag):
        self.is_open &= tag != "span"

    def handle_data(self, data):
        if self.is_open:
            self.lines[-1] += data

    def names(self) -> list[str]:
        return [" ".join(line.split()) for line in self.lines if line.strip()]


def test_extract_entry_names_handles_html_edge_cases(spark):
    pages_df = spark.createDataFrame(
        list(enumerate(PAGES)), "page_id long, html string"
    )
    expected = [
        (page_id, *entry)
        for page_id, names in enumerate(PAGES.values())
        for entry in enumerate(names)
    ]
    assert sorted(extract_entry_names(pages_df).collect()) == expected


def test_extract_facility_names_matches_reference_parser(spark, odd_dir, odd_tables):
    expected = [
        (page.page_id, *entry)
        for page in odd_tables["directory_pages"].collect()
        for entry in enumerate(EntryParser(page.html or "").names())
    ]
    assert sorted(extract_facility_names(spark, odd_dir).collect()) == sorted(expected)


def test_geocodes_use_latest_valid_response(spark):
    earlier = datetime(2022, 9, 1)
    later = datetime(2022, 9, 2)
    rows = [
        (1, "tie", later, make_geocode_response(("7", "8"))),
        (2, "tie", later, make_geocode_response()),
        (3, "never", later, "{"),
    ]
    for index, body in enumerate(NEWER_RESPONSES):
        rows += [
            (200 + index, str(index), earlier, make_geocode_response(("1", "2"))),
            (100 + index, str(index), later, body),
        ]
    geocodes_df = get_latest_geocodes(
        spark.createDataFrame(rows, INPUT_SCHEMAS["geocoder_responses"])
    )
    expected = {
        str(index): geocode for index, geocode in enumerate(NEWER_RESPONSES.values())
    }
    assert {row.name: row[1:] for row in geocodes_df.collect()} == expected | {
        "tie": MISSED
    }


def test_facility_geocoding_and_area_coverage(spark, odd_dir, odd_tables, tmp_path):
    entries = geocode_facility_directory(spark, odd_dir, str(tmp_path)).collect()
    assert {entry.status for entry in entries} == {"found", "not_found", "unanswered"}
    written_rows = Counter(
        tuple(row.values()) for row in read_csv_folder(tmp_path / "facilities")
    )
    assert written_rows == Counter(
        (entry.name, str(entry.lat or "Not Found"), str(entry.lng or "Not Found"))
        for entry in entries
    )

    sites = [
        brute_force.mercator(entry.lat, entry.lng) for entry in entries if entry.lat
    ]
    listing_counts = Counter()
    covered_counts = Counter()
    for row in (
        load_corrected_listings(odd_tables).dropna(subset=["planning_area"]).collect()
    ):
        listing_counts[row.planning_area] += 1
        if brute_force.is_valid_coordinate(row.lat, row.lng):
            point = brute_force.mercator(row.lat, row.lng)
            covered_counts[row.planning_area] += any(
                math.dist(point, site) < 3000 for site in sites
            )
    coverage_rows = directory_coverage_by_area(spark, odd_dir, str(tmp_path)).collect()
    assert sorted(row[:3] for row in coverage_rows) == sorted(
        (area, count, covered_counts[area]) for area, count in listing_counts.items()
    )
    unlocated = read_csv_folder(tmp_path / "reports" / "unlocated_facilities")
    assert {row["name"] for row in unlocated} == {
        entry.name for entry in entries if not entry.lat
    }
