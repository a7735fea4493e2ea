"""A minimal .xlsx codec for one table, used inside Spark tasks.

Only what report and tracker workbooks need: one table, inline or shared
strings, numbers and booleans.  Writing streams rows into the zip entry, so a
task holds one batch of rows at a time, never a whole sheet.  The table is the
first worksheet; where that is full, it goes on in the next ones, each of which
repeats the header.
Text is escaped the way spreadsheet files require: XML-invalid control
characters become ``_xHHHH_`` and a carriage return a character reference,
so every string survives a round trip.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

MAX_SHEET_ROWS = 1_048_576

#: Rows that are compressed together.
ROWS_AT_ONCE = 256

#: Bytes of a worksheet's XML that are read together.
PART_BYTES = 2 << 20

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    "{sheets}</Types>"
)
_SHEET_TYPE = (
    '<Override PartName="/xl/worksheets/sheet{n}.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<Relationships xmlns="{_PKG_REL_NS}">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<workbook xmlns="{_NS}" xmlns:r="{_REL_NS}">'
    "<sheets>{sheets}</sheets></workbook>"
)
_SHEET = '<sheet name="Sheet{n}" sheetId="{n}" r:id="rId{n}"/>'
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<Relationships xmlns="{_PKG_REL_NS}">{{sheets}}</Relationships>'
)
_SHEET_REL = (
    '<Relationship Id="rId{n}" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet{n}.xml"/>'
)

_INVALID_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
_TO_ESCAPE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff&<>]|_x")
_LITERAL_ESCAPE = re.compile(r"_(x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_SHEET_DATA = re.compile(rb"<((?:[\w.-]+:)?)sheetData\s*>")
_ROW_NUMBER = re.compile(rb"\sr\s*=\s*[\"'](\d+)")
#: Texts that may be the index of a shared string.
_INDEX = re.compile(rb">\s*(\d{1,9})\s*<")


def column_letters(index: int) -> str:
    """0 -> 'A', 25 -> 'Z', 26 -> 'AA'."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def column_index(ref: str) -> int:
    """'B7' -> 1."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        else:
            break
    return n - 1


def encode_text(text: str) -> str:
    """Escape a string for a spreadsheet text element."""
    if _TO_ESCAPE.search(text) is None:
        return text
    text = _LITERAL_ESCAPE.sub(r"_x005F_\1", text)
    text = _INVALID_XML.sub(lambda m: f"_x{ord(m.group()):04X}_", text)
    return escape(text).replace("\r", "&#13;")


def decode_text(text: str) -> str:
    """Undo ``_xHHHH_`` escapes."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, int):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, float):
        if value != value:
            return ""
        return f'<c r="{ref}"><v>{repr(value)}</v></c>'
    text = str(value)
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{encode_text(text)}</t></is></c>'


class SheetWriter:
    """Stream rows into a new workbook at ``target`` (a path or a binary file); full sheets continue on further ones."""

    def __init__(self, target, header: Sequence[str]):
        self._zip = zipfile.ZipFile(target, "w", compression=zipfile.ZIP_DEFLATED, allowZip64=True)
        self._header = header
        self._letters = [column_letters(i) for i in range(len(header))]
        self._sheets, self.data_rows = 0, 0
        self._next_sheet()

    def _next_sheet(self) -> None:
        self._sheets += 1
        self._sheet = self._zip.open(f"xl/worksheets/sheet{self._sheets}.xml", "w", force_zip64=True)
        self._row = 0
        self._waiting = [f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<worksheet xmlns="{_NS}"><sheetData>']
        self._put_row(self._header)

    def _end_sheet(self) -> None:
        self._waiting.append("</sheetData></worksheet>")
        self._put_waiting()
        self._sheet.close()

    def _put_waiting(self) -> None:
        self._sheet.write("".join(self._waiting).encode("utf-8"))
        self._waiting = []

    def _put_row(self, values: Sequence) -> None:
        self._row += 1
        r = self._row
        cells = "".join(_cell(f"{self._letters[i]}{r}", v) for i, v in enumerate(values))
        self._waiting.append(f'<row r="{r}">{cells}</row>')
        if len(self._waiting) >= ROWS_AT_ONCE:
            self._put_waiting()

    def write_row(self, values: Sequence) -> None:
        if self._row == MAX_SHEET_ROWS:
            self._end_sheet()
            self._next_sheet()
        self._put_row(values)
        self.data_rows += 1

    def write_rows(self, rows: Iterable[Sequence]) -> None:
        for row in rows:
            self.write_row(row)

    def close(self) -> None:
        self._end_sheet()
        each = lambda template: "".join(template.replace("{n}", str(n)) for n in range(1, self._sheets + 1))
        self._zip.writestr("[Content_Types].xml", _CONTENT_TYPES.replace("{sheets}", each(_SHEET_TYPE)))
        self._zip.writestr("_rels/.rels", _ROOT_RELS)
        self._zip.writestr("xl/workbook.xml", _WORKBOOK.replace("{sheets}", each(_SHEET)))
        self._zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS.replace("{sheets}", each(_SHEET_REL)))
        self._zip.close()


def _sheet_paths(zf: zipfile.ZipFile) -> Iterator[str]:
    """Where the worksheets are in the file, in the order of the workbook."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = wb.findall(f"{{{_NS}}}sheets/{{{_NS}}}sheet")
    if not sheets:
        raise ValueError("workbook has no sheet")
    try:
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    except KeyError:
        yield "xl/worksheets/sheet1.xml"
        return
    targets = {rel.get("Id"): rel.get("Target") for rel in rels}
    for sheet in sheets:
        target = targets.get(sheet.get(f"{{{_REL_NS}}}id"))
        if target is None:
            raise ValueError("sheet not found in workbook relations")
        if target.startswith("/"):
            yield target.lstrip("/")
        else:
            yield "xl/" + target if not target.startswith("xl/") else target


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    for si in ET.fromstring(data).iter(f"{{{_NS}}}si"):
        out.append(decode_text("".join(t.text or "" for t in si.iter(f"{{{_NS}}}t"))))
    return out


class SheetPart(NamedTuple):
    """Some rows of a table, readable without the rest of the workbook."""

    xml: bytes
    #: Shared strings by index, all that the part uses.
    strings: dict[int, str]
    #: Sheet row before the first of this part, and what to add to sheet rows for rows of the table.
    position: int
    before: int
    #: Whether the first row is a repeated header.
    repeats: bool


def iter_sheet_parts(content: bytes) -> Iterator[SheetPart]:
    """Yield the first sheet and those that continue it in parts of about ``PART_BYTES``.

    A sheet continues the one before if that is full and both begin with the same
    row, which is left out then; row numbers go on.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(zf)
    header, before, last = None, 0, MAX_SHEET_ROWS
    for path in _sheet_paths(zf):
        if last < MAX_SHEET_ROWS:
            return
        last, first = 0, None
        for xml, end in _parts_of_sheet(zf, path):
            used = range(len(shared)) if end is None or not shared else set(map(int, _INDEX.findall(xml)))
            strings = {i: shared[i] for i in used if i < len(shared)}
            part = SheetPart(xml, strings, last, before, first is None and header is not None)
            if first is None:
                first = next(_rows_of_xml(part), None)
                if first is None or header not in (None, first):
                    return
                header = first
            yield part
            if end is None:
                for last, _ in _rows_of_xml(part):
                    pass
            else:
                last = end
        before += last - header[0]


def rows_of_part(part: SheetPart) -> Iterator[tuple[int, list]]:
    """Yield (row number, values by column) of a part.

    Text cells give str, numbers their text as written, booleans 'TRUE' or 'FALSE'; missing cells are None.
    """
    rows = _rows_of_xml(part)
    if part.repeats:
        next(rows)
    for position, values in rows:
        yield part.before + position, values


def iter_sheet_rows(content: bytes) -> Iterator[tuple[int, list]]:
    """Yield the rows of all parts of a workbook's table, as ``rows_of_part`` does."""
    for part in iter_sheet_parts(content):
        yield from rows_of_part(part)


def _parts_of_sheet(zf: zipfile.ZipFile, path: str) -> Iterator[tuple[bytes, int | None]]:
    """Cut a worksheet after whole rows into XML documents; with each comes the number of its last row.

    Where comments, CDATA or another encoding could hide the ends of rows, the rest of the sheet
    stays whole, and None comes with it.
    """
    with zf.open(path) as sheet:
        text = sheet.read(PART_BYTES)
        start = _SHEET_DATA.search(text)
        head, prefix = (text[: start.end()], start[1]) if start else (b"", b"")
        if b"<" + prefix + b"worksheet" not in head or b"<!" in head:
            yield text + sheet.read(), None
            return
        row_end, tail = b"</" + prefix + b"row>", b"</" + prefix + b"sheetData></" + prefix + b"worksheet>"
        row_tag = re.compile(b"<" + re.escape(prefix) + rb"row(?=[\s/>])[^>]*>")
        text, last = text[len(head) :], 0
        while b"<!" not in text:
            block = sheet.read(PART_BYTES)
            cut = text.rfind(row_end) + len(row_end) if block else len(text)
            if cut >= len(row_end):
                last = _last_row(row_tag.findall(text, 0, cut), last)
                yield head + text[:cut] + (tail if block else b""), last
                text = text[cut:]
            if not block:
                return
            text += block
        yield head + text + sheet.read(), None


def _last_row(tags: list[bytes], before: int) -> int:
    """Number of the last of some rows, by their tags; rows without a number follow the one before."""
    for after, tag in enumerate(reversed(tags)):
        if number := _ROW_NUMBER.search(tag):
            return int(number[1]) + after
    return before + len(tags)


def _rows_of_xml(part: SheetPart) -> Iterator[tuple[int, list]]:
    row_tag, cell_tag = f"{{{_NS}}}row", f"{{{_NS}}}c"
    v_tag, is_tag, t_tag = f"{{{_NS}}}v", f"{{{_NS}}}is", f"{{{_NS}}}t"
    position = part.position
    for _, elem in ET.iterparse(io.BytesIO(part.xml), events=("end",)):
        if elem.tag != row_tag:
            continue
        position = int(elem.get("r") or position + 1)
        values: list = []
        next_col = 0
        for c in elem.iter(cell_tag):
            ref = c.get("r")
            col = column_index(ref) if ref else next_col
            next_col = col + 1
            kind = c.get("t", "n")
            if kind == "inlineStr":
                node = c.find(is_tag)
                if node is None:
                    value = None
                elif len(node) == 1 and node[0].tag == t_tag:
                    value = decode_text(node[0].text or "")
                else:
                    value = decode_text("".join(t.text or "" for t in node.iter(t_tag)))
            else:
                v = c.find(v_tag)
                raw = v.text if v is not None else None
                if raw is None:
                    value = None
                elif kind == "s":
                    value = part.strings[int(raw)]
                elif kind == "b":
                    value = "TRUE" if raw.strip() == "1" else "FALSE"
                elif kind in ("str", "e"):
                    value = decode_text(raw)
                else:
                    value = raw
            if col >= len(values):
                values.extend([None] * (col + 1 - len(values)))
            values[col] = value
        yield position, values
        elem.clear()
