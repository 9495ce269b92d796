"""Slow, plain versions of the text-reading jobs, one row and one character at a time, to test the real ones against."""

import csv
import html
import html.entities
import io
import re
import socket
import string
from functools import cache
from urllib.parse import unquote

from crawlrisk import schemas
from tests.support import load

WHITESPACE = " \t\n\r\f\v"
EXTRACTED_TAGS = {
    "a",
    "embed",
    "form",
    "iframe",
    "img",
    "input",
    "link",
    "meta",
    "object",
    "script",
    "title",
}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SCRIPT_MARKERS = """
    eval( escape( unescape( exec( document.cookie window.location setTimeout( setInterval( prompt( alert( confirm(
""".split()
NULL_FEATURES = dict.fromkeys(schemas.FEATURES)
NULL_TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}

csv.field_size_limit(1 << 30)


def scan_until(text, start, stop_at):
    """The first position from `start` whose character satisfies `stop_at`, or the end."""
    while start < len(text) and not stop_at(text[start]):
        start += 1
    return start


def url_parts(url):
    text = "".join(
        c for c in url[scan_until(url, 0, lambda c: c > " ") :] if c not in "\t\r\n"
    )
    scheme, colon, after = text.partition(":")
    if (
        colon
        and scheme[:1].isalpha()
        and set(scheme) <= set(string.ascii_letters + string.digits + "+-.")
    ):
        scheme, text = scheme.lower(), after
    else:
        scheme = ""
    end = scan_until(text, 2, lambda c: c in "/?#") if text.startswith("//") else 0
    netloc = text[2:end]
    return {
        "url": url,
        "scheme": scheme,
        "netloc": netloc,
        "host": netloc.partition(":")[0].lower(),
        "origin": f"{scheme}://{netloc}",
        "rest": text[end:],
        "malformed": ("[" in netloc) != ("]" in netloc),
    }


def get_host(url):
    return url_parts(url)["host"]


def is_numeric_host(host):
    if not host or not set(host) <= set("0123456789abcdefx."):
        return False
    try:
        return len(socket.inet_aton(host)) == 4
    except OSError:
        return False


def url_features(url):
    parts = url_parts(url)
    host = parts["host"]
    values = [
        host.count("."),
        is_numeric_host(host),
        "@" in url,
        "-" in host,
        len(list(filter(str.isdigit, url))),
        "//" in url[7:],
        "https" in parts["netloc"].lower(),
        re.search(r"bit\.ly|goo\.gl|tinyurl\.com|ow\.ly|t\.co", host) is not None,
    ]
    return dict(zip(schemas.URL_FEATURES, map(int, values), strict=True))


def decode(text):
    def replace(match):
        is_known = match[1].startswith("#") or match[1] in html.entities.html5
        return html.unescape(match[0]) if is_known else match[0]

    return re.sub(r"&(#[0-9]+;|#[xX][0-9a-fA-F]+;|[A-Za-z0-9]+;)", replace, text)


def parse_start_tag(page, at):
    """The name, attributes and end of the start tag at `at`; None if the page ends inside it."""
    position = scan_until(page, at + 1, lambda c: c in WHITESPACE + "/>")
    name = page[at + 1 : position].lower()
    attributes = {}
    while (
        position := scan_until(page, position, lambda c: c not in WHITESPACE + "/")
    ) < len(page):
        if page[position] == ">":
            return name, attributes, position + 1
        end = scan_until(page, position + 1, lambda c: c in WHITESPACE + "/=>")
        attribute = page[position:end].lower()
        value = ""
        position = scan_until(page, end, lambda c: c not in WHITESPACE)
        if page.startswith("=", position):
            begin = scan_until(page, position + 1, lambda c: c not in WHITESPACE)
            if page.startswith(("'", '"'), begin):
                end = scan_until(page, begin + 1, page[begin].__eq__)
                value, position = page[begin + 1 : end], end + 1
            else:
                position = scan_until(page, begin, lambda c: c in WHITESPACE + ">")
                value = page[begin:position]
        attributes[attribute] = decode(value)
    return None


def tokenize_html(page):
    """Yield (kind, value) for each run of text, comment, end tag, declaration and start tag."""
    at = 0
    while at < len(page):
        following = page[at + 1 : at + 2]
        if (
            page[at] != "<"
            or not following
            or following not in string.ascii_letters + "/!?"
        ):
            end = scan_until(page, at + 1, "<".__eq__)
            yield "text", page[at:end]
        elif page.startswith("<!--", at):
            comment = page[at + 4 :].partition("-->")[0]
            end = at + len(comment) + 7
            yield "comment", comment
        elif following in "/!?" and ">" in page[at:]:
            end = page.index(">", at) + 1
            yield "end" if following == "/" else "declaration", page[at:end]
        elif following.isalpha() and (found := parse_start_tag(page, at)):
            name, attributes, end = found
            element = {
                "tag": name,
                "attributes": attributes,
                "body": "",
                "closed": page[end - 2] == "/",
            }
            if name in ("script", "style"):
                closing = re.compile(rf"</{name}\s*>", re.IGNORECASE | re.ASCII).search(
                    page, end
                )
                element["body"], end = (
                    (page[end : closing.start()], closing.end())
                    if closing
                    else ("", len(page))
                )
            yield "start", element
        else:
            end = len(page)
            yield "text", page[at:]
        at = end


@cache
def elements(page):
    return [
        value
        for kind, value in tokenize_html(page)
        if kind == "start" and value["tag"] in EXTRACTED_TAGS
    ]


def get_attribute_values(page, tag, attribute):
    return [
        e["attributes"][attribute]
        for e in elements(page)
        if e["tag"] == tag and attribute in e["attributes"]
    ]


def script_bodies(page):
    return [element["body"] for element in elements(page) if element["tag"] == "script"]


def title_length(page):
    for opening in re.finditer("<title", page, re.IGNORECASE):
        found = parse_start_tag(page, opening.start())
        if found and [element["tag"] for element in elements(page[: found[2]])][
            -1:
        ] == ["title"]:
            content = re.split(
                r"</title\s*>", page[found[2] :], flags=re.IGNORECASE | re.ASCII
            )[0]
            break
    else:
        return 0
    pieces = []
    for kind, value in tokenize_html(content):
        if kind == "text" and pieces and pieces[-1][0] == "text":
            value = pieces.pop()[1] + value
        pieces.append((kind, value))
        if kind == "start" and value["tag"] in ("script", "style"):
            pieces[-1:] = [
                ("start", value | {"closed": False}),
                ("text", value["body"]),
                ("end", ""),
            ]
    while pieces and pieces[-1][0] == "end":
        pieces.pop()
    while pieces and pieces[0][0] == "end":
        pieces.pop(0)
    while (
        pieces
        and pieces[0][0] == "start"
        and not (pieces[0][1]["tag"] in VOID_TAGS or pieces[0][1]["closed"])
    ):
        pieces.pop(0)
    if len(pieces) != 1 or pieces[0][0] not in ("text", "comment"):
        return 0
    kind, value = pieces[0]
    return len(decode(value) if kind == "text" else value)


def extract_target_urls(page):
    """The targets whose hosts the features compare with the page's own."""
    loaded = [
        e["attributes"] for e in elements(page) if e["tag"] in ("img", "script", "link")
    ]
    resources = [
        attributes.get("src") or attributes.get("href", "") for attributes in loaded
    ]
    return {
        "link": get_attribute_values(page, "a", "href"),
        "form": [
            action
            for action in get_attribute_values(page, "form", "action")
            if action[:1] != "/"
        ],
        "resource": [target for target in resources if target[:4] == "http"],
    }


@cache
def markup_features(url, page):
    """Every feature but those of the certificate, whether or not the page has a parse error."""
    tags = [e["tag"] for e in elements(page)]
    aimed = extract_target_urls(page)
    images = get_attribute_values(page, "img", "src")
    code = " ".join(script_bodies(page))
    script_flags = [marker in code for marker in SCRIPT_MARKERS]
    script_flags.insert(2, re.search(r"[A-Za-z]\d\d\d", code) is not None)
    refreshes = "refresh" in map(
        str.lower, get_attribute_values(page, "meta", "http-equiv")
    )
    words_and_emails = re.findall(r"[\w.-]+(?:@[\w.-]+)?", page)

    def n_outside(urls):
        return sum(get_host(other) != get_host(url) for other in urls)

    values = [
        *url_features(url).values(),
        *map(tags.count, ("iframe", "embed", "object", "form", "a")),
        n_outside(aimed["resource"]),
        n_outside(aimed["form"]),
        *script_flags,
        tags.count("meta"),
        refreshes,
        "keywords" in map(str.lower, get_attribute_values(page, "meta", "name")),
        len(images),
        n_outside(source for source in images if source[:4] == "http"),
        sum(source[:5] == "data:" for source in images),
        len(page),
        len(aimed["link"]),
        len(aimed["link"]) - n_outside(aimed["link"]),
        "password" in get_attribute_values(page, "input", "type"),
        refreshes,
        sum("@" in found for found in words_and_emails),
        title_length(page),
    ]
    names = [
        name for name in schemas.FEATURES if name not in schemas.CERTIFICATE_FEATURES
    ]
    return dict(zip(names, map(int, values), strict=True))


def latest_per_key(rows, key, *order):
    return {
        row[key]: row
        for row in sorted(rows, key=lambda row: [row[name] for name in order])
    }


@cache
def latest_checks(folder):
    return latest_per_key(
        load(folder, "cert_snapshots"), "host", "checked_at", "check_id"
    )


def certificate_features(folder, url):
    check = latest_checks(folder).get(get_host(url))
    if url_parts(url)["scheme"] != "https":
        issuer = "Not HTTPS"
    elif not check or not check["handshake_ok"]:
        issuer = "Error"
    else:
        entries = filter(None, check["issuer"] or [])
        named = [
            None,
            *(entry["val"] for entry in entries if entry["attr"] == "organizationName"),
        ]
        issuer = "Unknown" if named[-1] is None else named[-1]
    return {
        "ssl_certificate_issuer": issuer,
        "is_cert_verified": int(issuer in ("Let's Encrypt", "DigiCert")),
    }


def page_features(folder, url, page):
    """`parse_error` and the 42 features."""
    if any(
        url_parts(target)["malformed"]
        for group in [[url], *extract_target_urls(page).values()]
        for target in group
    ):
        return {"parse_error": True, **NULL_FEATURES}
    return {
        "parse_error": False,
        **NULL_FEATURES,
        **markup_features(url, page),
        **certificate_features(folder, url),
    }


def load_stored_pages(folder):
    return list(
        {
            row["fetch_id"]: row
            for row in load(folder, "page_snapshots")
            if row["html"] is not None
        }.values()
    )


def is_usable(fetch):
    return (
        bool(fetch["fetch_ok"])
        and None not in (fetch["redirects"], fetch["html"])
        and fetch["redirects"] <= 1
    )


@cache
def latest_usable(folder):
    return latest_per_key(
        filter(is_usable, load(folder, "page_snapshots")),
        "url",
        "fetched_at",
        "fetch_id",
    )


def parse_robots_rules(body, crawler="mybot"):
    groups, current = [], None
    for line in re.split("\r\n|\r|\n", body):
        name, colon, value = (
            part.strip() for part in line.partition("#")[0].partition(":")
        )
        if line == "":
            current = None
        elif colon and name.lower() == "user-agent":
            if current is None or current["directives"]:
                groups.append(current := {"names": [], "directives": []})
            current["names"].append(value.lower())
        elif (
            colon
            and current
            and name.lower() in ("allow", "disallow", "crawl-delay", "request-rate")
        ):
            current["directives"].append((name.lower(), unquote(value)))
    groups = [group for group in groups if group["directives"]]
    specific = [
        g
        for g in groups
        if "*" not in g["names"] and any(name in crawler for name in g["names"])
    ]
    chosen = specific or [group for group in groups if "*" in group["names"]]
    directives = chosen[0]["directives"] if chosen else []
    return [
        {"allow": name == "allow" or not path, "prefix": path}
        for name, path in directives
        if "allow" in name
    ]


@cache
def rules_by_origin(folder):
    captures = latest_per_key(
        load(folder, "robots_snapshots"), "origin", "fetched_at", "capture_id"
    ).values()
    return {
        row["origin"]: parse_robots_rules(row["body"])
        for row in captures
        if row["http_status"] == 200 and row["body"]
    }


def evaluate_robots_rules(folder, url):
    if url is not None and not (parts := url_parts(url))["malformed"]:
        for rule_no, rule in enumerate(
            rules_by_origin(folder).get(parts["origin"], []), 1
        ):
            if (unquote(parts["rest"]) or "/").startswith(rule["prefix"]):
                return {"allowed": rule["allow"], "rule_no": rule_no}
    return {"allowed": True, "rule_no": None}


def build_feature_row(folder, listed, fetch):
    """The feature table's row for a catalog row and one fetch of its URL, or None for no fetch."""
    features = dict(NULL_FEATURES)
    if not evaluate_robots_rules(folder, listed["url"])["allowed"]:
        status = "robots_blocked"
    elif fetch is None or not is_usable(fetch):
        status = "fetch_failed"
    else:
        features = page_features(folder, fetch["url"], fetch["html"])
        status = "parse_error" if features.pop("parse_error") else "ok"
    return {
        "row_id": listed["row_id"],
        "url": listed["url"],
        "label": listed["label"],
        "status": status,
        **features,
    }


@cache
def feature_table(folder):
    return [
        build_feature_row(folder, row, latest_usable(folder).get(row["url"]))
        for row in load(folder, "url_catalog")
    ]


def decode_file_content(content):
    return content.decode("utf-8", "ignore").replace("\r\n", "\n").replace("\r", "\n")


def parse_csv_records(text):
    return [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]


def parse_number(field, kind):
    """The field's value, or a ValueError if it is not a plainly written number of that type."""
    if kind == "double" and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field
    ):
        return float(field)
    bound = 2**31 if kind == "int" else 2**63
    if (
        kind != "double"
        and re.fullmatch("[+-]?[0-9]+", field)
        and -bound <= int(field) < bound
    ):
        return int(field)
    raise ValueError(field)


def load_delivered_records(folder):
    records = []
    for file in load(folder, "catalog_files"):
        header, *lines = parse_csv_records(file["content"]) or [[]]
        for record_no, fields in enumerate(lines, 2):
            values = dict.fromkeys(schemas.CATALOG_RECORD)
            problem = None
            if [name.lower() for name in header] != list(values):
                problem = "bad_header"
            elif len(fields) > len(values):
                problem = "extra_fields"
            else:
                try:
                    values |= {
                        name: field if kind == "string" else parse_number(field, kind)
                        for (name, kind), field in zip(
                            schemas.CATALOG_RECORD.items(), fields, strict=False
                        )
                        if field not in NULL_TOKENS
                    }
                except ValueError:
                    problem = "bad_number"
            records.append(
                {
                    "file_name": file["file_name"],
                    "record_no": record_no,
                    "problem": problem,
                    **values,
                }
            )
    return records


def area_under_curve(labels, scores):
    """The share of mixed pairs that the scores order rightly, ties counting half."""
    ones = [score for label, score in zip(labels, scores, strict=True) if label == 1]
    zeros = [score for label, score in zip(labels, scores, strict=True) if label == 0]
    wins = sum((one > zero) + (one == zero) / 2 for one in ones for zero in zeros)
    return wins / (len(ones) * len(zeros)) if ones and zeros else None
