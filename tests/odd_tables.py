"""Generate small input tables of edge cases. All names, people, documents and corrupt data are synthetic.

Values are sampled from short lists to produce duplicate keys, tied timestamps and combinations of edge cases. The
data is skewed: one domain accounts for about a third of the rows in every log table.
"""

from __future__ import annotations

import csv
import io
import json
import random
import zipfile
from datetime import datetime, timedelta

from tests.support import build_zip

HOT_DOMAIN = "hot.nl"
DOMAINS = [
    *(
        HOT_DOMAIN,
        "a.nl",
        "A.NL",
        "b.a.nl",
        "x.y.b.a.nl",
        "www.a.nl",
        "mail.c.test",
        "c.test",
        "d.test",
        "e.twice",
    ),
    *(
        "f.unmapped",
        "nodot",
        ".nl",
        "nl",
        "g.test.",
        "h..test",
        "-i.test",
        "j-.test",
        "é.nl",
        "😀.test",
        "～.test",
    ),
    *(
        "httpshop.test",
        "http://k.test",
        "l.null",
        "m.nan",
        'q"uo,te.nl',
        "back\\E(slash.test",
        "two words.test",
    ),
    *(
        "_dmarc.a.nl",
        "n" * 64 + ".test",
        "o." * 127 + "nl",
        "\ufeffmarked.nl",
        "\\N",
        "line\nbreak.nl",
    ),
    *(f"site{i}.{tld}" for i in range(12) for tld in ("nl", "test")),
]
ADDRESSES = [
    *(f"192.0.2.{octet}" for octet in range(40)),
    "127.0.0.10",
    "127.0.0.53",
    "127.0.0.2",
    "",
]
REGISTRARS = ["Alpha B.V.", "alpha b.v.", 'Beta "Names", Inc.', "Gamma", "", " ", None]
RULE_IDS = ["contrast", "label", "Label", "title", "", None]


class RowGenerator:
    """Generate rows for each table from a single seeded random number generator."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def domain(self) -> str:
        return HOT_DOMAIN if self.random.random() < 0.3 else self.pick(*DOMAINS)

    def padded(self, text: str) -> str:
        return (
            self.pick("", "", "", " ", "\t", "\xa0")
            + text
            + self.pick("", "", "", " ", "\u3000", "\r")
        )

    def moment(self) -> datetime:
        """Sample a timestamp near the North American DST start, in five-minute steps, sometimes a microsecond off."""
        offset = timedelta(
            minutes=5 * self.random.randrange(60), microseconds=self.pick(0, 0, 0, 1)
        )
        return datetime(2025, 3, self.pick(9, 9, 9, 1, 15, 24)) + offset

    def numbered(self, row_factory, count: int) -> list[tuple]:
        """Generate rows prefixed with unique, non-contiguous IDs in random order."""
        return [
            (row_id, *row_factory())
            for row_id in self.random.sample(range(-5, 3 * count), count)
        ]

    def log(self, row_factory, count: int) -> list[tuple]:
        """Generate rows with IDs and timestamps, duplicating 10% of them to simulate redelivery."""
        rows = self.numbered(lambda: (self.moment(), *row_factory()), count)
        return rows + self.random.sample(rows, count // 10)

    def line(self) -> str:
        return self.padded(
            self.pick(
                self.domain(), self.domain(), f"only{self.random.randrange(40)}.nl", ""
            )
        )

    def archive(self) -> tuple:
        def generate_content() -> bytes:
            lines = self.some(
                lambda: self.line().encode()
                + self.pick(b"\n", b"\r\n", b"\r", b"\xff\n"),
                6,
            )
            return (
                self.pick(b"", b"\xef\xbb\xbf")
                + b"".join(lines)
                + self.pick(b"", b"last.test")
            )

        member_names = self.random.sample(
            ["a.txt", "sub/", "sub/é.txt", "b"], self.random.randint(0, 4)
        )
        valid_zip = build_zip(
            *(
                (name, b"" if name.endswith("/") else generate_content())
                for name in member_names
            )
        )
        uncompressed_zip = build_zip(
            ("a.txt", b"lost.test\n"),
            ("b.txt", b"intact.test\n"),
            compression=zipfile.ZIP_STORED,
        )
        corrupt_zip = self.pick(
            valid_zip[:-9],
            b"",
            b"<html>Not found</html>",
            uncompressed_zip.replace(b"intact", b"broken"),
        )
        name = self.pick(
            "list.zip", "list.zip", "list.zip", "list.ZIP", "list.zip.part"
        )
        return (
            self.moment(),
            name,
            self.pick(valid_zip, valid_zip, valid_zip, corrupt_zip),
        )

    def directories(self) -> list[tuple]:
        services = [
            [["nl", "twice"], ["https://one.example//", "http://ignored.example"]],
            [["unmapped"], []],
            [[], ["https://nobody.example"]],
            ["flat", "shape"],
            [["three"], ["lists"], ["https://three.example"]],
            None,
            [["test", "twice", "null"], ["https://two.example/rdap"]],
            [["nl"], ["https://one.example/"]],
        ]
        stale_body = json.dumps({"services": [[["nl"], ["https://old.example"]]]})
        bodies = [
            stale_body,
            json.dumps({"services": services}, indent=2),
            stale_body[:-3],
            f"[{stale_body}]",
            '{"services": 1}',
        ]
        rows = [
            (row_id, datetime(2025, 3, max(row_id, 2)), body)
            for row_id, body in enumerate(bodies, 1)
        ]
        return [*rows, (9, datetime(2025, 3, 1), stale_body)]

    def csv_file(self) -> tuple:
        header = self.pick(
            ["domain", "count", "tld", "rdap", "rdap_link"],
            [" RDAP Link", "Extra, note", "Domain\t", "TLD"],
            ["domain"],
            ["two\nlines", "domain", "count"],
            ["domain", "tld", "TLD "],
            ["Domain Name", "tld"],
        )

        def generate_field() -> str:
            return self.pick(
                self.line(),
                self.domain(),
                "",
                "null",
                "NA",
                "ends\\",
                'a,"b"',
                "x\r\n\ny",
                '"\n"',
            )

        widths = self.some(lambda: len(header) + self.pick(0, 0, 0, 0, 1, -1), 12)
        line_end = self.pick("\n", "\r\n")
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=line_end,
            quoting=self.pick(csv.QUOTE_ALL, csv.QUOTE_MINIMAL),
        )
        writer.writerows(
            [
                *self.some(list, 2),
                header,
                *([generate_field() for _ in range(width)] for width in widths),
            ]
        )
        content = buffer.getvalue()
        return "links.csv", self.pick(
            content,
            content,
            content,
            content.removesuffix(line_end),
            self.pick("", line_end),
        )

    def catalog_row(self) -> tuple:
        def generate_count() -> str | None:
            return self.pick(
                "0",
                "3",
                "40",
                " 7 ",
                "+7",
                "007",
                "-1",
                "7.0",
                "1e3",
                "٣",
                "9" * 18,
                "9" * 19,
                "",
                None,
            )

        def generate_field() -> str | None:
            return self.pick(
                "192.0.2.1 | 192.0.2.2",
                "Error: timeout",
                ' "a",\r\nb\\ ',
                "null",
                "nan",
                "",
                None,
            )

        return (
            self.pick(self.domain(), self.domain(), self.line(), None),
            self.pick("nl", "nl", "NL", "test", "", " ", None),
            self.pick("active", "active,locked", "", None),
            self.pick("2020-01-05", "1999-12-31", "2021-02-30", "", None),
            self.pick(*REGISTRARS),
            self.pick("NL", "NL", "nl", "NL ", "", None),
            self.pick("ns1.dns.test", "", None),
            self.pick("True", "False", None),
            *(
                generate_count(),
                generate_field(),
                generate_field(),
                generate_field(),
                generate_count(),
            ),
        )

    def entity(self) -> dict:
        address = self.pick(
            ["", "", "Main 1", "Town", None, "1234", "NL"],
            ["", "", ["Unit 2", "Side 3"], "[12]", "North", "", "DE", "extra"],
            ["", "", "too short"],
            "plain text",
        )
        vcard_properties = self.some(
            lambda: self.pick(
                ["fn", {}, "text", self.pick(*REGISTRARS)],
                ["fn", {}, "text", self.pick(*REGISTRARS)],
                [
                    "email",
                    {"type": "work"},
                    "text",
                    self.pick("a@mail.test", " A@Mail.test\t", "b@b.test", " ", None),
                ],
                ["adr", {}, "text", address],
                self.pick(["FN", {}, "text", "ignored"], ["fn"], []),
            ),
            7,
        )
        roles = "registrant administrative technical registrar registrar reseller abuse Registrar".split()
        nested_entities = [
            {
                "roles": ["registrar"],
                "vcardArray": ["vcard", [["fn", {}, "text", "Nested"]]],
            }
        ]
        sampled_roles = self.some(lambda: self.pick(*roles), 2)
        return self.with_gaps(
            roles=sampled_roles,
            vcardArray=["vcard", vcard_properties],
            entities=nested_entities,
        )

    def with_gaps(self, **fields) -> dict:
        """Build a JSON object, randomly omitting fields, setting them to null or replacing lists with strings."""
        result = {}
        for name, value in fields.items():
            rand = self.random.random()
            if rand > 0.04:
                result[name] = (
                    None
                    if rand < 0.07
                    else "text" if rand < 0.1 and isinstance(value, list) else value
                )
        return result

    def response(self) -> tuple:
        actions = (
            "registration",
            "registration",
            "last changed",
            "last update of RDAP database",
            "expiration",
            "",
        )
        dates = (
            *(
                "2020-02-29T23:59:59Z",
                "2019-12-31T23:30:00.123456-00:45",
                "2025-03-09T02:30:00+14:00",
                "2025-04-01",
            ),
            *(
                "2021-02-29",
                "2020-01-01T24:00:00Z",
                "2020-01-01T10:00:60Z",
                "2020-01-01T10:00:00",
                "2020-01-01Z",
            ),
            *(
                "2020-01-01T10:00:00.1234567Z",
                "2020-1-1",
                "0000-01-01",
                "0001-01-01T00:00:00+01:00",
                "1582-10-10",
                "",
            ),
        )
        servers = ("ns1.dns.test", "ns1.dns.test", "NS2.dns.test.", " ns3.dns.test", "")
        document = self.with_gaps(
            ldhName=self.domain(),
            status=self.pick(["active"], ["active"], ["active", "locked"], []),
            events=self.some(
                lambda: self.with_gaps(
                    eventAction=self.pick(*actions), eventDate=self.pick(*dates)
                ),
                6,
            ),
            entities=self.pick(
                self.some(self.entity, 8), self.some(self.entity, 8), []
            ),
            nameservers=self.some(
                lambda: self.with_gaps(ldhName=self.pick(*servers)), 2
            ),
            secureDNS=self.with_gaps(delegationSigned=self.pick(True, False)),
        )
        valid_body = json.dumps(
            document, indent=self.pick(None, 1), ensure_ascii=self.pick(True, False)
        )
        invalid_body = self.pick(
            valid_body[:-1],
            f"[{valid_body}]",
            f"{valid_body} x",
            valid_body + valid_body,
            "<html>",
            "{'a': 1}",
            "null",
            "",
            None,
        )
        status = self.pick(200, 200, 200, 200, 429, 429, 404, None)
        registry = self.pick(
            "one.example",
            "one.example",
            "two.example",
            self.pick("two.example", "rare.example"),
        )
        return (
            self.domain(),
            registry,
            status,
            self.pick(10, 25, None),
            self.pick(valid_body, valid_body, f" {valid_body}\n", invalid_body),
            None,
        )

    def lookup(self) -> tuple:
        record_type = self.pick(
            "A",
            "A",
            "AAAA",
            "CNAME",
            "MX",
            "NS",
            "TXT",
            "TXT",
            "SRV",
            "SOA",
            "PTR",
            "CAA",
        )
        name = (
            self.pick(*ADDRESSES)
            if record_type == "PTR"
            else self.pick("", "", "", "_dmarc.", "www.") + self.domain()
        )
        txt_values = (
            *(
                "v=spf1 -all",
                "V=SPF1",
                "v=spf10",
                "v=DMARC1; p=reject",
                " v = DMARC1;sp=none; P=Quarantine;p=none",
            ),
            *(
                "v=spf1 include:a.nl ~include:C.test. redirect=d.test",
                "v=DMARC1; p=none",
                "v=DMARC1",
                "",
            ),
            *('a" "b | c', 'x text = "y'),
        )
        mx_values = (
            "10 mx.post.test.",
            "9 MX.Other.test",
            "09 a.b.c.test",
            "0 .",
            f"5 mx.{name}",
            "123456 big",
            "7 one",
        )

        def generate_record() -> str:
            return {
                "CNAME": f"canonical name = {self.pick(self.domain(), self.domain().upper() + '.', 'end.test', '')}",
                "MX": f"mail exchanger = {self.pick(*mx_values)}",
                "NS": f"nameserver = {self.pick('ns1.dns.test.', 'NS2.DNS.test', 'ns9.dns.test', '.')}",
                "TXT": f'text = "{self.pick(*txt_values)}'
                + self.pick('"', '"', '"', '""', ""),
                "SRV": "mail addr = admin.test mail addr = again",
                "SOA": "serial = 2025",
                "PTR": self.pick(
                    f"Name:\t{self.domain()}",
                    "name = lower.test",
                    "Name: 127.0.0.1.test",
                ),
            }.get(record_type, f"Address: {self.pick(*ADDRESSES)}")

        records = self.some(
            lambda: self.pick("x\t", "x\t", "x\t", "") + self.padded(generate_record()),
            2,
        )
        stdout = self.pick("\n", "\r\n", "\r").join(
            ["Server:\t127.0.0.1", "Address:\t127.0.0.1#53", "", *records]
        )
        return (
            name,
            record_type,
            *self.pick(
                *[(stdout, None)] * 6, ("", None), (None, self.pick("timed\nout", None))
            ),
        )

    def discovery_run(self) -> tuple:
        domain = self.domain()
        hosts = (
            f"www.{domain}",
            f"WWW.{domain}.",
            f"*.{domain}",
            f".{domain}",
            domain,
            f"x{domain}",
            "other.test",
            "",
        )
        stdout = self.pick("\n", "\r\n", "\r").join(
            self.some(lambda: self.padded(self.pick(*hosts)), 3)
        )
        tool = self.pick("assetfinder", "subfinder", "amass", "dnsx", "unknown")
        return (
            domain,
            tool,
            self.pick(0, 0, 0, 1, None),
            self.pick(stdout, stdout, stdout, None),
        )

    def url(self, domain: str) -> str:
        path = self.pick(
            "",
            "/",
            "/",
            "?q",
            "#top",
            ":8080/",
            ".evil.test/",
            f"/{self.random.randrange(4)}",
        )
        return (
            self.pick(
                "https://",
                "https://",
                "https://",
                "http://",
                "https://www.",
                "HTTPS://",
            )
            + domain
            + path
        )

    def spider_run(self) -> tuple:
        domain = self.domain()
        text = "".join(
            self.some(
                lambda: f"URL:{self.url(domain)}"
                + self.pick(" ", "\n", ", ", "\r\n", "?next="),
                8,
            )
        )
        return (
            domain,
            self.pick(False, False, False, True),
            self.pick(text, text, text, None),
        )

    def link(self) -> tuple:
        domain = self.domain()
        edge_case_url = self.pick(
            None,
            "",
            "mailto:a@b.test",
            "https://",
            "https://www.",
            "http://sub.a.nl",
            "http://new.test",
        )
        return (
            domain,
            self.url(domain),
            self.pick(
                self.url(domain),
                self.url(domain),
                self.url(self.domain()),
                edge_case_url,
            ),
        )

    def large_site(self) -> list[tuple]:
        """Generate a 12-page link chain that cycles back to the home page, with 310 leaf pages linked from /deep/7."""
        home_url = f"https://{HOT_DOMAIN}"
        chain = [
            home_url,
            f"{home_url}/",
            *(f"{home_url}/deep/{level}" for level in range(12)),
            home_url,
        ]
        edges = [
            *zip(chain, chain[1:]),
            *((chain[9], f"{home_url}/leaf/{i}") for i in range(310)),
        ]
        return [
            (100_000 + i, self.moment(), HOT_DOMAIN, *edge)
            for i, edge in enumerate(edges)
        ]

    def attribute(self, name: str, value: str) -> str:
        unrelated_attrs = f'data-{name}="no" title="a > <a>"'
        quoted = [
            f'{name}="{value}"',
            f"{name.upper()} = '{value}'",
            f'{unrelated_attrs}\n{name}="{value}"',
        ]
        unquoted = (
            [f"{name}={value} "]
            if value and not any(character.isspace() for character in value)
            else []
        )
        return self.pick(
            *quoted,
            *unquoted,
            f'{name}="{value}" {name}="second"',
            f'data-{name}="{value}"',
            name,
        )

    def anchor(self) -> str:
        href = self.pick(
            *(
                "/a.zip",
                "b.zip",
                "../../../c",
                "./d/../e/.",
                "?page=2",
                "#top",
                "",
                " /Pad/é\n",
                "//cdn.test/x/../y",
            ),
            *(
                "https://hot.nl/f?x=1&amp;y=&#233;&#x41;&euro;",
                "mailto:a@mail.test",
                "javascript:/a/../b",
            ),
        )
        content = self.pick(
            "text",
            "<b>bold</b>",
            "",
            " &nbsp;&#32;",
            "<!-- hidden -->",
            "&lt;",
            "1 < 2",
            self.image(),
        )
        return f"<{self.pick('a', 'A')} {self.attribute('href', href)}>{content}</a>"

    def image(self) -> str:
        return (
            f"<img src=x.png {self.attribute('alt', self.pick('logo', '', '&nbsp;'))}>"
        )

    def menu(self, depth: int = 0) -> str:
        def generate_item() -> str:
            nested = (
                self.menu(depth + 1) if depth < 2 and self.random.random() < 0.2 else ""
            )
            return f"<li>{self.pick('', self.anchor(), self.anchor(), f'<span>{self.anchor()}</span>')}{nested}</li>"

        css_class = self.pick(
            "dropdown-menu",
            "dropdown-menu",
            "show\tdropdown-menu",
            "dropdown-menu-like",
            "Dropdown-Menu",
        )
        return f'<UL class="{css_class}">{"".join(self.some(generate_item, 4))}</ul>'

    def dropdown(self, depth: int = 0) -> str:
        label = self.pick(
            "Get",
            "Get",
            "Get <i title=account></i>",
            "Log<b>OUT</b>",
            "My &#65;ccount",
            "",
        )
        button = self.pick("{}", "{}", "{}", "{}", "<p>{}</p>", "<i>{}</i>").format(
            f"<button>{label}</button>"
        )
        nested = (
            self.dropdown(depth + 1) if depth < 2 and self.random.random() < 0.2 else ""
        )
        children = [button, self.menu(), "<br>", nested]
        self.random.shuffle(children)
        css_class = self.pick("dropdown", "dropdown", "big dropdown", "dropdown-wrap")
        return f'<div class="{css_class}">{"".join(children)}</div>'

    def snapshot(self) -> tuple:
        domain = self.pick(HOT_DOMAIN, "a.nl", *(f"site{i}.test" for i in range(12)))
        viewport = self.pick(
            "width=device-width",
            "User-Scalable = No",
            "user-scalable=0",
            "user-scalable&#61;no",
        )
        non_rendered = (
            f"<!-- {self.menu()} -->",
            f"<script>write('{self.dropdown()}<h1>')</SCRIPT>",
            "<style><img></style>",
        )
        head = self.some(
            lambda: self.pick(
                f"<title>{self.pick('Home', ' ', '&nbsp;')}</title>",
                f"<base {self.attribute('href', self.pick('/v2/', 'https://cdn.test/c/d', '../up/?q', ''))}>",
                f"<meta name={self.pick('viewport', 'robots')} {self.attribute('content', viewport)}>",
            ),
            3,
        )
        factories = (
            self.anchor,
            self.image,
            self.dropdown,
            self.dropdown,
            lambda: self.pick("<h1>Hi</h1>", *non_rendered),
        )
        body = self.some(lambda: self.pick(*factories)(), 8)
        html = f"<!DOCTYPE html><html {self.attribute('lang', self.pick('nl', ' '))}><head>{''.join(head)}</head><body>"
        html += "".join(body) + self.pick("<abbr>x</abbr></body></html>", "")
        url = f"https://{domain}" + self.pick("", "/", "/dir/page.html?old#frag")
        return domain, url, self.pick(*[html] * 12, "", None)

    def stored_page(self) -> tuple:
        return self.pick(self.padded(self.url(self.domain())), "ftp://a.nl", None), None

    def attempt(self) -> tuple:
        def generate_rule_result() -> dict | None:
            tags = self.pick(["wcag2a"], ["wcag2a", "wcag2aa", None], [], None)
            rule = {
                "rule_id": self.pick(*RULE_IDS),
                "impact": self.pick("critical", "minor", None),
                "tags": tags,
            }
            return self.pick(
                *[{**rule, "node_count": self.pick(1, 2**31 - 1, None)}] * 5, None
            )

        result = {
            name: self.pick(*[self.some(generate_rule_result, 5)] * 5, None)
            for name in ("passes", "violations", "incomplete")
        }
        error = self.pick('said "no",\r\nthen left\\', "\\N", "", None)
        return (
            self.random.randrange(4),
            self.domain(),
            self.pick(1, 1, 2, 2, 3),
            self.pick(result, None),
            error,
        )


def build(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = RowGenerator(seed)
    return {
        "list_archives": generator.numbered(generator.archive, 40),
        "domain_lines": generator.numbered(lambda: (generator.line(),), 400),
        "registry_bootstrap": generator.directories(),
        "csv_files": generator.numbered(generator.csv_file, 50),
        "catalog_rows": generator.numbered(generator.catalog_row, 200),
        "rdap_responses": generator.log(generator.response, 400),
        "dns_lookups": generator.log(generator.lookup, 1500),
        "subdomain_runs": generator.log(generator.discovery_run, 250),
        "spider_logs": generator.log(generator.spider_run, 120),
        "page_links": generator.log(generator.link, 1200) + generator.large_site(),
        "page_snapshots": generator.log(generator.snapshot, 150),
        "a11y_attempts": generator.log(generator.attempt, 500),
        "pages": generator.numbered(generator.stored_page, 150),
        "site_mirrors": generator.log(generator.snapshot, 30),
    }
