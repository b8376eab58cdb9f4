"""A direct, single-threaded reading of the export parsing rules.

It walks each file's bytes character by character and is used only as a
reference the Spark plans are compared with.
"""

from __future__ import annotations

MARKERS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
CANDIDATES = [",", "\t", ";", "|", " ", ":"]
BLANK = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xa0")


def strip_end(s: str) -> str:
    if s.endswith("\r\n"):
        return s[:-2]
    if s.endswith("\n"):
        return s[:-1]
    return s


def delimiter(first_line: bytes) -> str | None:
    s = strip_end(first_line.decode("latin-1"))
    out, i = [], 0
    while i < len(s):
        if s[i] == '"':
            j = s.find('"', i + 1)
            i = len(s) if j < 0 else j + 1
        else:
            out.append(s[i])
            i += 1
    bare = "".join(out)
    for d in CANDIDATES:
        if d in bare:
            return d
    return None


def records(lines: list[tuple[int, bytes]], d: str | None):
    """Records of one file: (first_line_no, last_line_no, text, stray, open)."""
    out = []
    state = "start"  # start | unquoted | quoted | after
    stray = False
    rec_first, buf = None, []
    for line_no, raw in lines:
        text = raw.decode("latin-1")
        if rec_first is None:
            rec_first, buf, stray = line_no, [], False
        buf.append(text)
        i = 0
        while i < len(text):
            ch = text[i]
            if state == "quoted":
                if ch == '"':
                    if i + 1 < len(text) and text[i + 1] == '"':
                        i += 2
                        continue
                    state = "after"
                i += 1
                continue
            if ch == "\n":
                out.append((rec_first, line_no, "".join(buf), stray, False))
                rec_first, state = None, "start"
                i += 1
                continue
            if d is not None and ch == d:
                state = "start"
            elif state == "start":
                state = "quoted" if ch == '"' else "unquoted"
            elif state == "after":
                if not (ch == "\r" and text[i + 1:i + 2] == "\n" and i + 2 == len(text)):
                    stray = True
                    state = "unquoted"
            i += 1
    if rec_first is not None:
        out.append((rec_first, lines[-1][0], "".join(buf), stray, state == "quoted"))
    return out


def cells(text: str, d: str | None) -> list[str]:
    if d is None:
        if text.startswith('"'):
            return [text[1:-1].replace('""', '"')]
        return [text]
    out, cur, i, quoted = [], [], 0, False
    while True:
        if i >= len(text):
            out.append("".join(cur))
            return out
        if not cur and not quoted and text[i] == '"':
            j = i + 1
            while True:
                k = text.find('"', j)
                if text[k:k + 2] == '""':
                    j = k + 2
                    continue
                break
            out_cell = text[i + 1:k].replace('""', '"')
            i = k + 1
            # past the closing quote: the next char is a delimiter or the end
            out.append(out_cell)
            if i >= len(text):
                return out
            i += 1
            if i >= len(text):
                out.append("")
                return out
            continue
        if text[i] == d:
            out.append("".join(cur))
            cur = []
            i += 1
            if i >= len(text):
                out.append("")
                return out
            continue
        cur.append(text[i])
        i += 1


def cp1251(s: str) -> str:
    return s.encode("latin-1").decode("cp1251", errors="replace")


def parse_file(lines: list[tuple[int, bytes]]):
    """Everything the Spark plans report about one file."""
    lines = sorted(dict(lines).items())
    info = {"records": [], "error": None, "delimiter": None}
    if not lines:
        info["error"] = "empty_file"
        return info
    d = delimiter(lines[0][1])
    info["delimiter"] = d
    recs = records(lines, d)
    info["records"] = [(a, b) for a, b, _, _, _ in recs]
    data = b"".join(r for _, r in lines)
    if b"\x98" in data:
        info["error"] = "undefined_byte"
    elif any(r[3] for r in recs):
        info["error"] = "stray_quote"
    elif recs and recs[-1][4]:
        info["error"] = "unclosed_quote"
    if info["error"]:
        return info
    parsed = [cells(cp1251(strip_end(t)), d) for _, _, t, _, _ in recs]
    kept = [c for c in parsed if not (len(c) == 1 and all(ch in BLANK for ch in c[0]))]
    info["blank"] = len(parsed) - len(kept)
    if not kept:
        info["header"], info["data"] = None, []
        return info
    header, data_rows = kept[0], kept[1:]
    info["header"] = header
    info["data"] = data_rows
    if any(len(r) > len(header) for r in data_rows):
        info["error"] = "long_row"
    return info


def header_names(header: list[str]) -> list[str]:
    named = [f"Unnamed: {i}" if c == "" else c for i, c in enumerate(header)]
    out: list[str] = []
    for n in named:
        if n in out:
            k = 1
            while f"{n}.{k}" in out:
                k += 1
            n = f"{n}.{k}"
        out.append(n)
    return out
