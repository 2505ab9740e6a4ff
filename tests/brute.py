"""Straightforward single-process versions of the jobs, for comparison.

Each function follows the job's definition row by row with plain Python
loops (visited sets, sequential replay), which makes it slow but easy to
check by reading. Tests run the Spark jobs and these on the same small
tables and compare the results.
"""

from __future__ import annotations

import hashlib
import io
import math
import os
import re
import zipfile

import pyarrow.parquet as pq

HEADER_ROW = 5
MAX_COLS = 18


def read_rows(folder: str, name: str) -> list[dict]:
    """All rows of input table ``name`` in ``folder``, as dicts."""
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
NAMED = {
    "Software P/N": "software_pn",
    "Préf": "prefix",
    "Number": "number",
    "Based On": "based_on",
    "Creation Date": "creation_date",
    "Archive Date": "archive_date",
    "Study Number": "study_number",
    "Expedition Date": "expedition_date",
}
KIND_RANK = {"coded": 0, "ct_coded": 1, "study": 2}


def column_of(header: str) -> str:
    return NAMED.get(header, header.lower().replace(" ", "_"))


def sheet_table(sheet_rows: list[dict]) -> list[dict]:
    headers, data = {}, {}
    for r in sheet_rows:
        if r["sheet_no"] != 0:
            continue
        if r["row_no"] == HEADER_ROW:
            headers[r["file"]] = list(r["cells"])[:MAX_COLS]
        elif r["row_no"] > HEADER_ROW:
            data[(r["file"], r["row_no"])] = list(r["cells"])
    out = []
    for (file, row_no), cells in data.items():
        names = [column_of(h) for h in headers.get(file, [])]
        row = {"file": file, "row_no": row_no, "kind": file.split("/")[-2] if "/" in file else None}
        for i, name in enumerate(names):
            if name not in row:
                value = cells[i] if i < len(cells) else None
                row[name] = None if value == "" else value
        out.append(row)
    return out


def reference(row: dict) -> str | None:
    if row["kind"] in ("coded", "ct_coded"):
        pn, v = row.get("software_pn"), row.get("version")
        if pn is None:
            return None
        return pn if v is None else f"{pn}-{v}"
    if row["kind"] == "study":
        p, n = row.get("prefix"), row.get("number")
        if p is None or n is None:
            return None
        return str(int(p) * 1_000_000 + int(n))
    return None


def registry(sheet_rows: list[dict], pattern: str = "SD CT") -> list[dict]:
    rows = []
    for r in sheet_table(sheet_rows):
        r = dict(r)
        r["reference"] = reference(r)
        r["source_rank"] = KIND_RANK.get(r["kind"])
        if r.get("target") is not None and re.search(pattern, r["target"]):
            rows.append(r)
    rows.sort(key=lambda r: (r["source_rank"], r["file"], r["row_no"]))
    for i, r in enumerate(rows):
        r["id"] = i
    dated = sorted((r for r in rows if r["creation_date"] is not None),
                   key=lambda r: r["id"])
    dated.sort(key=lambda r: r["creation_date"], reverse=True)
    undated = [r for r in rows if r["creation_date"] is None]
    for pos, r in enumerate(dated + undated):
        r["pos"] = pos
    return sorted(rows, key=lambda r: r["pos"])


def lineage(reg: list[dict]) -> dict:
    """Tips, parents, walks, chains and rejects, by direct loops."""
    by_pos = {r["pos"]: r for r in reg}
    parent = {}
    for r in reg:
        if r["reference"] is None:
            continue
        parent[r["pos"]] = None
        if r["based_on"] is None:
            continue
        for q in reg:  # already in pos order: first other match wins
            if q["pos"] != r["pos"] and q["reference"] == r["based_on"]:
                parent[r["pos"]] = q["pos"]
                break
    tips = []
    for r in reg:
        if r["reference"] is None:
            continue
        if not any(q["pos"] < r["pos"] and q["based_on"] == r["reference"] for q in reg):
            tips.append(r["pos"])
    cyclic = set()
    for start in parent:
        seen, p = set(), start
        while p is not None and p not in seen:
            seen.add(p)
            p = parent[p]
        if p is not None:
            cyclic.add(start)
    walks = {}
    for t in tips:
        if t in cyclic:
            continue
        path, p = [], t
        while p is not None:
            path.append(p)
            p = parent[p]
        walks[t] = path
    chains = []
    kept = sorted(t for t, w in walks.items() if len(w) >= 2)
    for no, t in enumerate(kept, start=1):
        path = list(reversed(walks[t]))
        root = by_pos[path[0]]["reference"]
        for step, p in enumerate(path):
            r = by_pos[p]
            chains.append({
                "chain_no": no, "step": step, "root": root, "chain_label": f"{root}_{no}",
                "pos": p, "id": r["id"], "reference": r["reference"], "based_on": r["based_on"],
                "creation_date": r["creation_date"], "author": r["author"], "comments": r["comments"],
                "target": r["target"],
            })
    rejects = [(r["id"], "null_reference") for r in reg if r["reference"] is None]
    rejects += [(by_pos[p]["id"], "cycle") for p in cyclic]
    return {"parent": parent, "tips": tips, "walks": walks, "chains": chains, "rejects": rejects, "cyclic": cyclic}


SERIAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")


def parse_serial(text):
    if text is None or not SERIAL.match(text):
        return 0.0
    return float(text)


def serial_to_epoch(serial: float) -> int:
    if math.isnan(serial) or math.isinf(serial) or abs(serial) >= 1e14:
        serial = 0.0
    return (int(serial) - 25569) * 86400


def replay(chains: list[dict], domain: str = "example.com") -> list[dict]:
    """Commits of every root by sequential replay with a visited map."""
    commits = []
    by_root: dict[str, list[dict]] = {}
    for c in sorted(chains, key=lambda c: (c["chain_no"], c["step"])):
        by_root.setdefault(c["root"], []).append(c)
    for root, rows in by_root.items():
        first_chain = rows[0]["chain_no"]
        root_row = rows[0]
        author = root_row["author"] or "no_author_found"
        commits.append({
            "root": root, "seq": 0, "parent_seq": None, "chain_no": None, "reference": None,
            "branch": None, "message": "First init", "author_name": author,
            "author_email": author.replace(" ", "").lower() + "@" + domain,
            "commit_time": serial_to_epoch(parse_serial(root_row["creation_date"])),
        })
        visited: dict[str, int] = {}
        seq = 0
        by_chain: dict[int, list[dict]] = {}
        for c in rows:
            by_chain.setdefault(c["chain_no"], []).append(c)
        for chain_no, steps in by_chain.items():
            branch = None
            last_new = None
            on_first = chain_no == first_chain
            for i, c in enumerate(steps):
                if c["reference"] in visited:
                    continue
                if last_new is not None:
                    parent = last_new
                elif on_first or i == 0:
                    parent = 0
                else:
                    parent = visited.get(steps[i - 1]["reference"], 0)
                if branch is None:
                    branch = root if on_first else c["reference"]
                seq += 1
                author = c["author"] or "no_author_found"
                comment = c["comments"] if c["comments"] is not None else (
                    "no_comment_found" if on_first else "no_comments_found")
                local = author.replace(" ", "")
                commits.append({
                    "root": root, "seq": seq, "parent_seq": parent, "chain_no": chain_no,
                    "reference": c["reference"], "branch": branch,
                    "message": f"[{c['reference']}] {comment}", "author_name": author,
                    "author_email": (local.lower() if on_first else local) + "@" + domain,
                    "commit_time": serial_to_epoch(parse_serial(c["creation_date"])),
                })
                visited[c["reference"]] = seq
                last_new = seq
    return commits


def blob_id(data: bytes) -> str:
    return hashlib.sha1(b"blob %d\x00" % len(data) + data).hexdigest()


def read_zip(content: bytes):
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            out = {}
            for info in z.infolist():
                data = z.read(info)
                out.setdefault(info.filename, data)
            return out
    except Exception:
        return None


def project_root(names: list[str]) -> str:
    folders = set()
    for n in names:
        parts = n.rstrip("/").split("/")
        depth = len(parts) if n.endswith("/") else len(parts) - 1
        for k in range(1, depth + 1):
            folders.add("/".join(parts[:k]))
    current = ""
    while True:
        prefix = current + "/" if current else ""
        subs = {f for f in folders if f.startswith(prefix) and "/" not in f[len(prefix):] and f != current}
        if len(subs) != 1:
            return current
        current = subs.pop()


def snapshot(content: bytes) -> dict[str, tuple[int, str]] | None:
    """Kept files (before ignore rules) of one archive: path → (size, blob id)."""
    members = read_zip(content)
    if members is None:
        return None
    root = project_root(list(members))
    out = {}
    for name, data in members.items():
        if name.endswith("/"):
            continue
        if root and not name.startswith(root + "/"):
            continue
        rel = name[len(root) + 1:] if root else name
        if ".git" in rel.split("/"):
            continue
        out[rel] = (len(data), blob_id(data))
    return out
