"""Per-document helpers for landed archives: open a ZIP, take a member, parse a JUnit report.

These run inside Arrow batches on the executors (see
:mod:`flakewatch.sources.archives`). They return raw fields only; statuses and
durations are derived from those fields with native column expressions.
"""

from __future__ import annotations

import io
import zipfile
import xml.etree.ElementTree as ET

# The archive member that holds the JUnit report; only an exact top-level match counts.
REPORT_MEMBER = "results.xml"

BAD_ARCHIVE = "bad_archive"
NO_RESULTS_XML = "no_results_xml"
MALFORMED_XML = "malformed_xml"
OK = "ok"


def open_archive(content: bytes | None) -> zipfile.ZipFile | None:
    """The archive, or None when the bytes are not a readable ZIP file."""
    if content is None:
        return None
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError, OSError, EOFError, NotImplementedError, RuntimeError):
        return None


def list_members(content: bytes | None) -> list[tuple[str, int]] | None:
    """(name, uncompressed size) of every member, or None for an unreadable archive."""
    archive = open_archive(content)
    if archive is None:
        return None
    with archive:
        return [(info.filename, info.file_size) for info in archive.infolist()]


def read_member(content: bytes | None, member: str = REPORT_MEMBER) -> tuple[str, bytes | None]:
    """(status, bytes) of one member: ``bad_archive``, ``no_results_xml`` or ``ok``.

    The member's bytes come back unchanged, with no decoding.
    """
    archive = open_archive(content)
    if archive is None:
        return BAD_ARCHIVE, None
    with archive:
        try:
            info = archive.getinfo(member)
        except KeyError:
            return NO_RESULTS_XML, None
        try:
            return OK, archive.read(info)
        except (zipfile.BadZipFile, ValueError, OSError, EOFError, NotImplementedError, RuntimeError):
            return BAD_ARCHIVE, None
        except Exception as exc:  # zlib and lzma raise their own error types
            if type(exc).__module__ in ("zlib", "_lzma", "lzma", "bz2", "_bz2"):
                return BAD_ARCHIVE, None
            raise


def parse_report(xml: bytes) -> tuple[bool, list[tuple[str | None, str | None, bool]]]:
    """(well_formed, cases) of a JUnit document.

    Cases are ``testcase`` elements outside any namespace, at any depth and the root
    included, in document order, each as (name, time text, has a direct ``failure``
    child). The parser honours the declared encoding and a byte-order mark; a
    document that is not well-formed yields ``(False, [])``.
    """
    try:
        root = ET.fromstring(xml)
    except (ET.ParseError, LookupError, ValueError, UnicodeError):
        return False, []
    cases = []
    for case in root.iter("testcase"):
        cases.append((case.get("name"), case.get("time"), case.find("failure") is not None))
    return True, cases


def first_failure_text(case: ET.Element) -> str | None:
    """All character data of a case's first direct ``failure`` child, nested elements included; None if it has none."""
    failure = case.find("failure")
    return None if failure is None else "".join(failure.itertext())


def parse_failures(xml: bytes) -> tuple[bool, list[tuple[str | None, str | None, str | None]]]:
    """(well_formed, cases) as :func:`parse_report` finds them, each as (name, time text, text of its failure or None)."""
    try:
        root = ET.fromstring(xml)
    except (ET.ParseError, LookupError, ValueError, UnicodeError):
        return False, []
    return True, [(case.get("name"), case.get("time"), first_failure_text(case)) for case in root.iter("testcase")]
