"""Generate small versions of all eight input tables by randomly combining edge-case fragments.

All data is synthetic, including the hosts, credentials and corrupted text.
"""

import math
import random
import re
from datetime import UTC, datetime, timedelta

from crawlrisk import schemas
from tests.support import write_table


def _split_fragments(text):
    """Split text into fragments delimited by ' | ' or an indented newline."""
    return re.split(r" \| |\n    ", text.removeprefix("\n    ").removesuffix("\n"))


SCHEMES = ["https://", "https://", "http://"] * 3 + _split_fragments(
    "HTTPS:// |  \x01https:// | ht\ttps:/\n/ | // |  | 1x://"
)
HOSTS = ["a.test"] * 12 + _split_fragments("""
    A.Test | www.a.test | a.test:8443 | u:p@a.test | bank.test@a.test | https-pay.test | cart.com.test
    192.0.2.1 | 0x7f.1 | 017.0.0.1 | 256.1.1.1 | [::1] | [bad | bad] | bücher.test |  | b.test
""")
PATHS = _split_fragments("""
     | / | /a/b | /a+b | /A | /caf%C3%A9/x | /café | /% | /%FF%zz | ?q=²٣ | #f//g | /x//y | /*/b | /%2Fa
""")
MARKUP = _split_fragments("""
    <a href='/x'> | <A HREF=http://a.test/> | <a href> | <a> | <a href = ' https://a.test'> | <a/href=//a.test>
    <a title="a > b" href="//b.test"> | <a data-href='http://[x'> | <a href="/1" href="http://a.test"> | <abbr>
    <a title='href="http://a.test"'> | <a href="https:&#x2F;&#47;a.test?a=1&amp;amp;b"> | <a href="x"name="y">
    <a it's href=y> | <a = href=z> | <a hrefs=1> | <a href=//a.test href> | <a href= > | <a href==//a.test>
    <a href="&notit; &amp &apos;&#0;&#x80;&#1;&#xD800;&#99999999999;"> | <a title="'>" name='"></script><a>'>
    <img> | <img src=""> | <img src=data:x/> | <img src="" href="http://b.test"> | <img src="httpdocs/a.png"/>
    <img src="HTTP://b.test"> | <img src="&#104;ttp&colon;//b.test/i"> | <link href=https://A.test/c>
    <form> | <form action=""> | <form action=#> | <form action="//b.test"> | <form action="https://b.test:1/p">
    <input type=password> | <input type="PASSWORD"> | <input data-type=password> | <IFRAME src=x></IFRAME>
    <embed> | <object\n> | <meta HTTP-EQUIV="Refresh"> | <meta http-equiv=" refresh"> | <meta name=KEYWORDS>
    <script>unescape(u1234);w('<iframe src=x>')</script> | <SCRIPT src=http://b.test/s>ev</SCRIPT\n>
    <script>al(</script>
    <script>x٣٤５;</scripts>alert(</script > | <script a='</script>'>prompt(document.cookie)</script>
    <script>setTimeout(setInterval(confirm(exec(window.location,retrieval(</script> | <script>"'>"'></script>
    <!-- <a href=x><script>eval(</script> --> | <!----> | <!-- -- ---> | <!DOCTYPE html> | <?x <a> ?> | </p>
    <title> A &amp; B </title> | <TITLE>A<b>B</b></TITLE> | <title><b><i>&#x1F512;x</i></b></title> | <title></title>
    <title>1 < 2 & 3</title> | <title><br>x</title> | <titles>x</titles> | <p onclick='alert(1)'> | < a> | <3 | <<
    <style>a{b:'<a>'}</style> | a@b@c@d  | logo@2x.png  |  @x x@  | 𝔷@é  | x@@y | text | \r\n | \x00 | & | > | ' | "
""")
RARE_MARKUP = _split_fragments("""
    <!-- | <script> | <style> | <title> | <a href=" | <a href='http://[bad/'> | <script/> | <img src=http://b]>
""")
ROBOTS_LINES = _split_fragments("""
    User-agent: * | User-agent: * |   USER-AGENT : *  # all | User-agent: MYBOT | user-agent:bot | User-agent:
    User-agent: MyBot/1.0 | User-agent: other | \ufeffUser-agent: * |  |  |   | # note | Sitemap: http://a.test/s
    Disallow: / | Disallow: | Disallow: /a | \tdisallow:/A # x | ALLOW: /a/b | Allow: /caf%C3%A9 | Disallow: /café/
    Disallow: /a+b | Disallow: /*/b | Disallow: /% | Disallow: /%FF | Disallow: ?q | Disallow: /x y\u00a0 | Allow
    Disallow # x: / | Disallow: /a:b | Disallowed: / | Crawl-delay: 1 | Request-rate: x | Disallow: /a\u2028b
""")
TEXTS = ["test", "test", "test", "x" * 5000, None] + _split_fragments("""
     |   | NA | null | Unknown | Z | b | ｚ | 🔒 | 0 | a,b | say "hi" | " | "" | back\\slash\\ | \\"
     padded  | two\nlines | cr\rlf\r\n | \r | \ttab | #hash | nul\x00x | \x00 | \ufeffmark
""")
NUMBER_EDGE_CASES = _split_fragments(
    f" 1 | 1  | 1.0 | 1e3 | .5 | 5. | 1d | ٣ | 1\n | inf | +7 | -0 | {2**31} | {2**63} | NA | "
)
ENCODING_EDGE_CASES = [
    bytes.fromhex(code)
    for code in "ff c0af eda080 efbfbd efbbbf e282 0dff0a 0d f4908080".split()
]
CSV_FRAGMENTS = [
    "a",
    "é",
    "1",
    ",",
    ",",
    ",",
    '"',
    '"',
    '""',
    "\n",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\\",
    "NA",
]


def random_page(rng):
    parts = rng.choices(MARKUP, k=rng.randrange(14))
    if rng.random() < 0.25:
        parts.insert(rng.randrange(len(parts) + 1), rng.choice(RARE_MARKUP))
    page = "".join(parts)
    return page[: rng.randrange(len(page) + 1)] if rng.random() < 0.3 else page


def random_url(rng):
    return rng.choice(SCHEMES) + rng.choice(HOSTS) + rng.choice(PATHS)


def random_robots_file(rng):
    return "".join(
        line + rng.choice(["\n", "\n", "\r\n", "\r"])
        for line in rng.choices(ROBOTS_LINES, k=14)
    )[:-1]


def random_csv(rng):
    return "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(40)))


def _random_timestamp(rng):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=40 * rng.randrange(6))


def _random_feature_values(rng, schema, label):
    """Generate feature values correlated with the label, including some missing and non-finite values."""
    values = {}
    for name, dtype in schema.items():
        label_bias = 0.4 * (label == 1) * (len(name) % 3)
        if dtype == "string":
            values[name] = rng.choice(TEXTS)
        elif rng.random() < 0.01:
            values[name] = (
                rng.choice([None, math.nan, math.inf]) if dtype == "double" else None
            )
        elif dtype == "int":
            values[name] = int(rng.random() < 0.2 + label_bias / 2)
        else:
            values[name] = (
                rng.gauss(label_bias, 1) * 1e-7
                if dtype == "double"
                else round(rng.gauss(10 + 3 * label_bias, 3))
            )
    return values


def _random_label(rng):
    return rng.choice([0] * 10 + [1] * 8 + [None, 2])


def _shuffle_with_duplicates(rng, rows):
    """Duplicate 10% of the rows, add 20 copies of the first row, and shuffle the result."""
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 20
    return rng.sample(rows, len(rows))


def _random_catalog(rng, urls):
    rows = []
    for row_id in rng.sample(range(-5, 2000), 400):
        label = _random_label(rng)
        values = _random_feature_values(rng, schemas.CATALOG_FEATURES, label)
        overrides = {
            "domainlength": values["urllength"],
            "isdomainip": 1,
            "noofpopup": None,
            "crypto": int(label == 1),
        }
        rows.append(
            {
                "row_id": row_id,
                "url": rng.choice([*urls, None, None, None]),
                **values,
                **overrides,
                "label": label,
            }
        )
    return rows


def _random_delivery_csv(rng, urls):
    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"\r\n') or rng.random() < 0.05
            else text
        )

    names = list(schemas.CATALOG_RECORD)
    lines = [
        rng.choice(
            [names] * 6
            + [
                [name.upper() for name in names],
                names[:-1],
                [*names, "more"],
                names[::-1],
            ]
        )
    ]
    for _ in range(rng.randrange(14)):
        url = rng.choice(
            [*urls[:30], "", "NA", "https://new.test/1", "https://new.test/2"]
        )
        fields = [
            url,
            *_random_feature_values(rng, schemas.CATALOG_FEATURES, 0).values(),
            _random_label(rng),
        ]
        if rng.random() < 0.4:
            fields[rng.choice([1, 4, 6, 54])] = rng.choice(NUMBER_EDGE_CASES)
        lines.append(rng.choice([fields] * 8 + [fields[:7], [*fields, ""], []]))
    return rng.choice(["\n", "\r\n", "\r"]).join(
        ",".join(map(format_field, line)) for line in lines
    )


def tables(seed=7):
    rng = random.Random(seed)
    urls = list(dict.fromkeys(random_url(rng) for _ in range(260)))
    fetches = [
        {
            "fetch_id": fetch_id,
            "url": rng.choice(urls),
            "site": rng.choice(["a.test", "a.test", "A.test", "", None]),
            "fetched_at": _random_timestamp(rng),
            "fetch_ok": rng.choice([True] * 8 + [False, None]),
            "redirects": rng.choice([0] * 6 + [1, -1, 2, None]),
            "html": None if rng.random() < 0.05 else random_page(rng),
        }
        for fetch_id in range(600)
    ]
    robots_captures = [
        {
            "capture_id": capture_id,
            "origin": rng.choice(["https://", "http://", "://"])
            + rng.choice(HOSTS[10:]),
            "fetched_at": _random_timestamp(rng),
            "http_status": rng.choice([200] * 8 + [403, None]),
            "body": None if rng.random() < 0.05 else random_robots_file(rng),
        }
        for capture_id in range(150)
    ]
    organizations = [
        "Let's Encrypt",
        "DigiCert",
        "DigiCert Inc",
        "let's encrypt",
        "Error",
        "",
        None,
    ]
    issuer_entries = [None, {"attr": "commonName", "val": "R3"}]
    issuer_entries += [
        {"attr": "organizationName", "val": name} for name in organizations
    ]
    cert_checks = [
        {
            "check_id": check_id,
            "host": rng.choice(HOSTS[10:]).partition(":")[0].lower(),
            "checked_at": _random_timestamp(rng),
            "handshake_ok": rng.choice([True] * 8 + [False, None]),
            "issuer": (
                None
                if rng.random() < 0.1
                else rng.choices(issuer_entries, k=rng.randrange(4))
            ),
        }
        for check_id in range(40)
    ]
    latest_check = {
        "checked_at": datetime(2025, 3, 2, tzinfo=UTC),
        "handshake_ok": True,
    }
    cert_checks.append(
        {
            "check_id": 40,
            "host": "www.a.test",
            "issuer": issuer_entries[:3],
            **latest_check,
        }
    )
    edge_case_names = [
        "_hidden.x",
        ".dot",
        "a b%20c.x",
        "sub/dir.x",
        "../up.x",
        "é:*?[x].gz",
        "",
        "n" * 300,
    ]
    page_files = [
        {
            "file_name": name,
            "url": rng.choice(urls),
            "content": b"".join(
                rng.choice(ENCODING_EDGE_CASES) + random_page(rng).encode()
                for _ in range(rng.randrange(4))
            ),
        }
        for name in [*edge_case_names, *(f"{number}.html" for number in range(-20, 20))]
    ]
    contents = {
        name: _random_delivery_csv(rng, urls)
        for name in [*edge_case_names, *(f"catalog-{n}.csv" for n in range(20))]
    }
    contents |= {
        "empty.csv": "",
        **{f"junk-{n}.csv": random_csv(rng) for n in range(20)},
    }
    catalog_files = [
        {"file_name": name, "received_at": _random_timestamp(rng), "content": text}
        for name, text in contents.items()
    ]
    scraped_features = [
        {
            "record_id": record_id,
            "url": rng.choice([*urls[:150], None, None, "https://unlisted.test"]),
            "label": (label := _random_label(rng)),
            **(
                _random_feature_values(rng, schemas.FEATURES, label)
                if rng.random() < 0.8
                else {}
            ),
        }
        for record_id in range(200)
    ]
    probabilities = [0.0, 0.25, 0.5, 0.5, 0.75, 1.0] * 5 + [
        1e-300,
        1 - 1e-16,
        None,
        math.nan,
        -0.1,
        1.5,
    ]
    scores = [
        {
            "score_id": score_id,
            "run_id": (run_id := rng.choice([1, 1, 1, 2, 3, 4 + score_id % 40])),
            "split": rng.choice(
                ["validation", "holdout", "holdout", "cv_train", "cv_test", "other"]
            ),
            "fold": rng.choice([1, 1, 2, 2, None]),
            "train_permille": rng.choice([100, 100, 1000, 1000, None]),
            "label": 0 if run_id == 2 else _random_label(rng),
            **{
                member: rng.choice(probabilities)
                for member in ("p_forest", "p_boost", "p_logistic")
            },
        }
        for score_id in range(900)
    ]
    return {
        "url_catalog": _random_catalog(rng, urls),
        "catalog_files": catalog_files,
        "page_snapshots": _shuffle_with_duplicates(rng, fetches),
        "page_files": page_files,
        "robots_snapshots": _shuffle_with_duplicates(rng, robots_captures),
        "cert_snapshots": _shuffle_with_duplicates(rng, cert_checks),
        "scraped_features": scraped_features,
        "member_scores": _shuffle_with_duplicates(rng, scores),
    }


def write_all_tables(folder, seed=7):
    for name, rows in tables(seed).items():
        write_table(f"{folder}/{name}.parquet", name, rows)
