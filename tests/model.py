"""Brute-force, single-process statement of what the jobs compute, for comparison in tests.

Written for clarity, not speed: plain dicts and lists over the landing table read with
pyarrow.  It shares no code with the library.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

WS = " \t\n\r"


class Duplicate(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse(text: str):
    """(status, value): status is 'ok', 'empty', 'syntax', 'trailing_text' or 'duplicate_key'."""
    s = text.strip(WS)
    if not s:
        return "empty", None
    dec = json.JSONDecoder(object_pairs_hook=_pairs, parse_constant=_reject_constant)
    try:
        value, end = dec.raw_decode(s)
    except Duplicate:
        # a duplicate is only reported once the text is otherwise well formed
        try:
            json.JSONDecoder(parse_constant=_reject_constant).raw_decode(s)
        except ValueError:
            return "syntax", None
        _, end = json.JSONDecoder().raw_decode(s)
        if s[end:].strip(WS):
            return "trailing_text", None
        return "duplicate_key", None
    except ValueError:
        return "syntax", None
    if s[end:].strip(WS):
        return "trailing_text", None
    return "ok", value


def has_roots(doc) -> bool:
    return (
        isinstance(doc, dict)
        and isinstance(doc.get("meta"), dict)
        and isinstance(doc.get("info"), dict)
        and isinstance(doc.get("innings"), list)
    )


def documents(value):
    return value if isinstance(value, list) else [value]


def loadable(text: str):
    status, value = parse(text)
    if status != "ok":
        return False, status, None
    docs = documents(value)
    if not docs or not all(has_roots(d) for d in docs):
        return False, "missing_root", None
    return True, None, docs


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def read_landed(source_dir: str):
    rows = pq.read_table(f"{source_dir}/match_files.parquet").to_pylist()
    versions = {}
    for r in rows:
        versions[(r["file_name"], r["last_modified"])] = r["content"]
    return versions


def read_corrections(source_dir: str):
    return pq.read_table(f"{source_dir}/match_corrections.parquet").to_pylist()


def raw_matches(source_dir: str):
    """List of dicts with the raw table's columns (roots as Python values)."""
    best = {}
    for (name, ts), content in read_landed(source_dir).items():
        ok, _, docs = loadable(content)
        if ok and (name not in best or ts > best[name][0]):
            best[name] = (ts, content, docs)
    out = []
    for name, (ts, content, docs) in best.items():
        for i, d in enumerate(docs, start=1):
            out.append(
                dict(
                    meta=d["meta"],
                    info=d["info"],
                    innings=d["innings"],
                    stg_file_name=name,
                    stg_file_row_number=i,
                    stg_file_hashkey=md5(content),
                    stg_modified_ts=ts,
                )
            )
    return out


def whole(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v)
    return None


def number_of(doc) -> int | None:
    return whole(doc["info"].get("match_type_number"))


def repair(raw, corrections):
    by_doc = {(r["stg_file_name"], r["stg_file_row_number"]): r for r in raw}
    drops = set()
    renumber = {}
    for c in corrections:
        action = (c["action"] or "").strip().lower()
        if action not in ("drop", "renumber"):
            continue
        if action == "renumber" and c["new_match_type_number"] is None:
            continue
        key = (c["file_name"], c["file_row_number"])
        doc = by_doc.get(key)
        if doc is None or number_of(doc) != c["match_type_number"]:
            continue
        if action == "drop":
            drops.add(key)
        else:
            rank = (c["entered_at"], c["correction_id"])
            if key not in renumber or rank > renumber[key][0]:
                renumber[key] = (rank, int(c["new_match_type_number"]))
    out = []
    for key, r in by_doc.items():
        if key in drops:
            continue
        r = dict(r)
        if key in renumber:
            r["info"] = dict(r["info"], match_type_number=renumber[key][1])
        out.append(r)
    return out


NULL_TOKENS = ("", "null", "\\n")


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        s = "true" if v else "false"
    elif isinstance(v, (dict, list)):
        return None
    else:
        s = str(v)
    return None if s in NULL_TOKENS else s


def at(obj, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(obj, list) or p >= len(obj):
                return None
            obj = obj[p]
        else:
            if not isinstance(obj, dict):
                return None
            obj = obj.get(p)
    return obj


def iso_date(v):
    import datetime as dt

    if not isinstance(v, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def initcap(s):
    if s is None:
        return None
    return " ".join(w[:1].upper() + w[1:].lower() for w in s.split(" "))


def clean_matches(repaired):
    out = []
    for r in repaired:
        info = r["info"]
        w = at(info, "outcome", "winner")
        winner = text(w) if isinstance(w, str) else None
        result = text(at(info, "outcome", "result"))
        if winner is not None:
            mr = "Result declared"
        elif result == "tie":
            mr = "Tie"
        elif result == "no result":
            mr = "No result"
        else:
            mr = result
        d = iso_date(at(info, "dates", 0))
        out.append(
            dict(
                match_type_number=whole(info.get("match_type_number")),
                event_name=text(at(info, "event", "name")),
                match_stage=text(at(info, "event", "match_number")) or text(at(info, "event", "stage")) or "NA",
                event_date=d,
                event_year=d.year if d else None,
                event_month=d.month if d else None,
                event_day=d.day if d else None,
                match_type=text(info.get("match_type")),
                season=text(info.get("season")),
                team_type=text(info.get("team_type")),
                overs=text(info.get("overs")),
                city=text(info.get("city")),
                venue=text(info.get("venue")),
                gender=text(info.get("gender")),
                first_team=text(at(info, "teams", 0)),
                second_team=text(at(info, "teams", 1)),
                match_result=mr,
                winner=winner or "NA",
                toss_winner=text(at(info, "toss", "winner")),
                toss_decision=initcap(text(at(info, "toss", "decision"))),
                stg_file_name=r["stg_file_name"],
                stg_file_row_number=r["stg_file_row_number"],
            )
        )
    return out


def balls(repaired):
    """One dict per delivery with its document, innings, over and ball positions."""
    for r in repaired:
        info = r["info"]
        teams = info.get("teams") or []
        for ii, inn in enumerate(r["innings"]):
            team = inn.get("team") if isinstance(inn, dict) else None
            for oi, ov in enumerate((inn.get("overs") or []) if isinstance(inn, dict) else []):
                for bi, d in enumerate(ov.get("deliveries") or []):
                    other = None
                    if len(teams) > 1 and team == teams[0]:
                        other = teams[1]
                    elif len(teams) > 1 and team == teams[1]:
                        other = teams[0]
                    yield dict(
                        doc=(r["stg_file_name"], r["stg_file_row_number"]),
                        number=number_of(r),
                        match_type=text(info.get("match_type")),
                        innings=ii,
                        over_index=oi,
                        ball=bi,
                        over=whole(ov.get("over")),
                        team=team,
                        bowling_team=other,
                        d=d,
                        bpo=whole(info.get("balls_per_over")) or 6,
                    )


def clean_delivery_rows(repaired):
    out = []
    for b in balls(repaired):
        d = b["d"]
        extras = sorted((d.get("extras") or {}).items()) or [(None, None)]
        wickets = d.get("wickets") or [None]
        runs = d.get("runs") or {}
        for ek, ev in extras:
            for w in wickets:
                out.append(
                    (
                        b["number"],
                        b["team"],
                        None if b["over"] is None else b["over"] + 1,
                        d.get("bowler"),
                        d.get("batter"),
                        d.get("non_striker"),
                        None if runs.get("batter") is None else str(runs.get("batter")),
                        None if runs.get("extras") is None else str(runs.get("extras")),
                        None if runs.get("total") is None else str(runs.get("total")),
                        ek,
                        ev,
                        w.get("kind") if w else None,
                        w.get("player_out") if w else None,
                    )
                )
    return out


def innings_summary(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[0], r[1])].append(r)
    out = {}
    for key, rs in groups.items():
        def total(i):
            vals = [int(r[i]) for r in rs if r[i] is not None]
            return sum(vals) if vals else None

        ex = [r[10] for r in rs if r[10] is not None]
        out[key] = (
            max((r[2] for r in rs if r[2] is not None), default=None),
            len(rs),
            total(6),
            total(7),
            sum(ex) if ex else None,
            total(8),
            sum(1 for r in rs if r[11] is not None),
        )
    return out


def innings_summary_per_ball(repaired):
    groups = defaultdict(list)
    for b in balls(repaired):
        groups[(b["number"], b["team"])].append(b)
    out = {}
    for key, bs in groups.items():
        def s(field):
            vals = [whole((x["d"].get("runs") or {}).get(field)) for x in bs]
            vals = [v for v in vals if v is not None]
            return sum(vals) if vals else None

        with_extras = [x["d"]["extras"] for x in bs if isinstance(x["d"].get("extras"), dict)]
        out[key] = (
            max(x["over"] for x in bs) + 1,
            len(bs),
            s("batter"),
            s("extras"),
            sum(sum(e.values()) for e in with_extras) if with_extras else None,
            s("total"),
            sum(len(x["d"].get("wickets") or []) for x in bs),
        )
    return out


def team_results(matches):
    c = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for m in matches:
        for team in {m["first_team"], m["second_team"]} - {None}:
            row = c[(team, m["match_type"])]
            row[0] += 1
            other = None
            if m["first_team"] != m["second_team"]:
                other = m["second_team"] if team == m["first_team"] else m["first_team"]
            if m["match_result"] == "Result declared" and m["winner"] == team:
                row[1] += 1
            elif m["match_result"] == "Result declared" and other is not None and m["winner"] == other:
                row[2] += 1
            elif m["match_result"] == "Tie":
                row[3] += 1
            elif m["match_result"] == "No result":
                row[4] += 1
            else:
                row[5] += 1
    return {k: tuple(v) for k, v in c.items()}


def innings_scores(repaired):
    out = {}
    for r in repaired:
        for ii, inn in enumerate(r["innings"]):
            ds = [d for ov in (inn.get("overs") or []) for d in (ov.get("deliveries") or [])]
            legal = [d for d in ds if not ({"wides", "noballs"} & set((d.get("extras") or {}).keys()))]
            wk = sum(1 for d in ds for w in (d.get("wickets") or []) if w.get("kind") != "retired hurt")
            out[(r["stg_file_name"], r["stg_file_row_number"], ii)] = (
                number_of(r),
                inn.get("team"),
                len(ds),
                len(legal),
                sum(whole((d.get("runs") or {}).get("total")) or 0 for d in ds),
                wk,
            )
    return out


def batting_partnerships(repaired):
    out = {}
    for r in repaired:
        for ii, inn in enumerate(r["innings"]):
            fallen = 0
            for ov in inn.get("overs") or []:
                for d in ov.get("deliveries") or []:
                    key = (r["stg_file_name"], r["stg_file_row_number"], ii, fallen + 1)
                    runs, n, names = out.get(key, (0, 0, set()))
                    names = names | {x for x in (d.get("batter"), d.get("non_striker")) if x is not None}
                    out[key] = (runs + (whole((d.get("runs") or {}).get("total")) or 0), n + 1, names)
                    fallen += len(d.get("wickets") or [])
    return {k: (v[0], v[1], sorted(v[2])) for k, v in out.items()}


def bowling_maidens(repaired):
    out = Counter()
    for r in repaired:
        bpo = whole(r["info"].get("balls_per_over")) or 6
        for ii, inn in enumerate(r["innings"]):
            for ov in inn.get("overs") or []:
                ds = ov.get("deliveries") or []
                bowlers = {d.get("bowler") for d in ds}
                if len(bowlers) != 1:
                    continue
                legal = [d for d in ds if not ({"wides", "noballs"} & set((d.get("extras") or {}).keys()))]
                conceded = sum(
                    (whole((d.get("runs") or {}).get("batter")) or 0)
                    + (d.get("extras") or {}).get("wides", 0)
                    + (d.get("extras") or {}).get("noballs", 0)
                    for d in ds
                )
                if len(legal) >= bpo and conceded == 0:
                    out[(r["stg_file_name"], r["stg_file_row_number"], ii, next(iter(bowlers)))] += 1
    return out


def percentile_window(values, q, tolerance=0.01):
    """Values acceptable as an approximate q-quantile: any rank within tolerance * n of ceil(q n)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    lo, hi = max(1, math.floor(target - tolerance * n)), min(n, math.ceil(target + tolerance * n))
    return set(s[lo - 1 : hi])


def _extras(d):
    e = d.get("extras")
    return e if isinstance(e, dict) else {}


def batter_totals(repaired):
    acc = defaultdict(lambda: [set(), 0, 0, 0, 0, 0])
    for b in balls(repaired):
        d = b["d"]
        if d.get("batter") is not None:
            row = acc[(d["batter"], b["team"], b["match_type"])]
            row[0].add(b["doc"])
            row[1] += 0 if "wides" in _extras(d) else 1
            r = whole((d.get("runs") or {}).get("batter"))
            row[2] += r or 0
            row[3] += 1 if r == 4 else 0
            row[4] += 1 if r == 6 else 0
        for w in d.get("wickets") or []:
            if w.get("player_out") is not None:
                row = acc[(w["player_out"], b["team"], b["match_type"])]
                row[5] += 1 if w.get("kind") != "retired hurt" else 0
    return {k: (len(v[0]), v[1], v[2], v[3], v[4], v[5]) for k, v in acc.items()}


def bowler_totals(repaired):
    not_bowler = {"run out", "retired hurt", "retired out", "obstructing the field"}
    acc = defaultdict(lambda: [set(), 0, 0, 0, 0, 0])
    for b in balls(repaired):
        d = b["d"]
        if d.get("bowler") is None:
            continue
        e = _extras(d)
        row = acc[(d["bowler"], b["bowling_team"], b["match_type"])]
        row[0].add(b["doc"])
        row[1] += 0 if ("wides" in e or "noballs" in e) else 1
        row[2] += (whole((d.get("runs") or {}).get("batter")) or 0) + e.get("wides", 0) + e.get("noballs", 0)
        row[3] += sum(1 for w in d.get("wickets") or [] if w.get("kind") not in not_bowler)
        row[4] += 1 if "wides" in e else 0
        row[5] += 1 if "noballs" in e else 0
    return {k: (len(v[0]), v[1], v[2], v[3], v[4], v[5]) for k, v in acc.items()}


def how_out(repaired):
    out = {}
    for b in balls(repaired):
        key = b["doc"] + (b["innings"],)
        d = b["d"]
        if d.get("batter") is not None:
            out.setdefault(key + (d["batter"],), None)
        for w in d.get("wickets") or []:
            name = w.get("player_out")
            if name is not None and out.get(key + (name,)) is None and (key + (name, "done")) not in out:
                out[key + (name,)] = w.get("kind")
                out[key + (name, "done")] = True
    return {k: v for k, v in out.items() if len(k) == 4}


def fielding_credits(repaired):
    c = Counter()
    for b in balls(repaired):
        for w in b["d"].get("wickets") or []:
            for f in w.get("fielders") or [] if isinstance(w.get("fielders"), list) else []:
                if isinstance(f, dict) and f.get("name") is not None:
                    c[(f["name"], w.get("kind"))] += 1
            if w.get("kind") == "caught and bowled" and b["d"].get("bowler") is not None:
                c[(b["d"]["bowler"], w.get("kind"))] += 1
    return dict(c)


_IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*\Z")


def _kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def _walk(path, v, out):
    out[(path, _kind(v))] += 1
    if isinstance(v, dict):
        for k, child in v.items():
            if _IDENT.match(k):
                _walk(f"{path}.{k}", child, out)
            else:
                esc = k.replace("\\", "\\\\").replace("'", "\\'")
                _walk(f"{path}['{esc}']", child, out)
    elif isinstance(v, list):
        for child in v:
            _walk(f"{path}[*]", child, out)


def profile(raw):
    docs, values = Counter(), Counter()
    for r in raw:
        per_doc = Counter()
        _walk("$", {"meta": r["meta"], "info": r["info"], "innings": r["innings"]}, per_doc)
        for key, n in per_doc.items():
            docs[key] += 1
            values[key] += n
    return {k: (docs[k], values[k]) for k in docs}


def player_careers(repaired):
    not_bowler = {"run out", "retired hurt", "retired out", "obstructing the field"}
    acc = defaultdict(lambda: [set(), set(), set(), 0, 0, 0, 0])
    for r in repaired:
        people = at(r["info"], "registry", "people") or {}
        doc = (r["stg_file_name"], r["stg_file_row_number"])
        for team, names in (r["info"].get("players") or {}).items():
            for name in names or []:
                pid = people.get(name)
                if pid is not None:
                    row = acc[pid]
                    row[0].add(name)
                    row[1].add(team)
                    row[2].add(doc)
    for b in balls(repaired):
        people = at(next(x for x in repaired if (x["stg_file_name"], x["stg_file_row_number"]) == b["doc"])["info"], "registry", "people") or {}
        d = b["d"]
        pid = people.get(d.get("batter"))
        if pid is not None:
            acc[pid][3] += whole((d.get("runs") or {}).get("batter")) or 0
            acc[pid][4] += 0 if "wides" in _extras(d) else 1
        pid = people.get(d.get("bowler"))
        for w in d.get("wickets") or []:
            if pid is not None and w.get("kind") not in not_bowler:
                acc[pid][5] += 1
            if pid is not None and w.get("kind") == "caught and bowled":
                acc[pid][6] += 1
            if w.get("kind") == "caught":
                for f in w.get("fielders") or []:
                    fid = people.get(f.get("name")) if isinstance(f, dict) else None
                    if fid is not None:
                        acc[fid][6] += 1
    return {k: (sorted(v[0]), sorted(v[1]), len(v[2]), v[3], v[4], v[5], v[6]) for k, v in acc.items()}


def _innings_balls(innings):
    return [d for over in (innings.get("overs") or []) for d in (over.get("deliveries") or [])]


def _total(deliveries):
    return sum(whole((d.get("runs") or {}).get("total")) or 0 for d in deliveries)


def batter_bowler_matchups(repaired):
    out = defaultdict(lambda: [0, 0, 0])
    not_credited = {"run out", "retired hurt", "retired out", "obstructing the field"}
    for r in repaired:
        people = at(r["info"], "registry", "people") or {}
        for d in (d for inn in r["innings"] for d in _innings_balls(inn)):
            batter, bowler = d.get("batter"), d.get("bowler")
            row = out[(text(at(r["info"], "match_type")), people.get(batter), batter, people.get(bowler), bowler)]
            row[0] += "wides" not in (d.get("extras") or {})
            row[1] += whole((d.get("runs") or {}).get("batter")) or 0
            row[2] += sum(w.get("player_out") == batter and w.get("kind") not in not_credited for w in d.get("wickets") or [])
    return {k: tuple(v) for k, v in out.items()}


def ground_records(repaired):
    completed = defaultdict(list)
    for r in repaired:
        info = r["info"]
        venue, overs, per_over = text(info.get("venue")), whole(info.get("overs")), whole(info.get("balls_per_over"))
        for i, inn in enumerate(r["innings"]):
            ds = _innings_balls(inn)
            legal = sum(not {"wides", "noballs"} & set(d.get("extras") or {}) for d in ds)
            out = sum(len(d.get("wickets") or []) for d in ds)
            full = overs is not None and legal >= overs * (per_over or 6)
            if venue is not None and ds and (i + 1 < len(r["innings"]) or out >= 10 or full):
                place = (r["stg_file_name"], r["stg_file_row_number"], i, inn.get("team"), _total(ds))
                completed[(venue.split(",")[0], text(info.get("match_type")))].append(place)
    records = set()
    for key, places in completed.items():
        for record, best in (("highest", max), ("lowest", min)):
            total = best(p[4] for p in places)
            records |= {(*key, record, *p) for p in places if p[4] == total}
    return records


def chase_win_rates(repaired):
    out = defaultdict(lambda: [0, 0])
    for r, m in zip(repaired, clean_matches(repaired)):
        if r["info"].get("overs") is None or m["match_result"] != "Result declared" or len(r["innings"]) < 2:
            continue
        first, second = r["innings"][:2]
        if first.get("team") == second.get("team") or m["winner"] not in (first.get("team"), second.get("team")):
            continue
        needed, wickets = _total(_innings_balls(first)) + 1, 0
        for n, over in enumerate(second.get("overs") or [], 1):
            needed -= _total(over.get("deliveries") or [])
            wickets += sum(len(d.get("wickets") or []) for d in over.get("deliveries") or [])
            if needed >= 1:
                state = out[(m["match_type"], n, wickets, needed // 10 * 10)]
                state[0] += 1
                state[1] += m["winner"] == second.get("team")
    return {k: (n, won, won / n) for k, (n, won) in out.items()}


def bowling_partnership_breaks(repaired):
    out, not_credited = {}, {"run out", "retired hurt", "retired out", "obstructing the field"}
    for r in repaired:
        for i, inn in enumerate(r["innings"]):
            number = 1
            lasted = 0
            for d in _innings_balls(inn):
                lasted += 1
                if d.get("wickets"):
                    taken = any(w.get("kind") not in not_credited for w in d["wickets"])
                    out[(r["stg_file_name"], r["stg_file_row_number"], i, number)] = (d.get("bowler") if taken else None, lasted)
                    number += len(d["wickets"])
                    lasted = 0
    return out


def event_standings(repaired):
    games = defaultdict(list)
    for r, m in zip(repaired, clean_matches(repaired)):
        teams = m["first_team"], m["second_team"]
        if m["event_name"] is None or r["info"].get("overs") is None or None in teams or teams[0] == teams[1]:
            continue
        runs, overs = defaultdict(int), defaultdict(float)
        for inn in r["innings"]:
            ds = _innings_balls(inn)
            legal = sum(not {"wides", "noballs"} & set(d.get("extras") or {}) for d in ds)
            all_out = sum(len(d.get("wickets") or []) for d in ds) >= 10
            runs[inn.get("team")] += _total(ds)
            overs[inn.get("team")] += r["info"]["overs"] if all_out else legal / (r["info"].get("balls_per_over") or 6)
        for team, other in (teams, teams[::-1]):
            key = (m["event_name"], m["season"], m["match_type"], m["gender"], team)
            games[key].append((m["match_result"], m["winner"] == team, m["winner"] == other, runs[team], overs[team], runs[other], overs[other]))
    out = {}
    for key, rows in games.items():
        won, lost = (sum(g[0] == "Result declared" and g[i] for g in rows) for i in (1, 2))
        tied, none = (sum(g[0] == result for g in rows) for result in ("Tie", "No result"))
        scored, faced, conceded, bowled = (sum(g[i] for g in rows if g[0] != "No result") for i in (3, 4, 5, 6))
        rate = scored / faced - conceded / bowled if faced and bowled else None
        out[key] = (len(rows), won, lost, tied, none, 2 * won + tied + none, rate)
    return out


def team_ratings(matches):
    """The ratings as the solution of a system of linear equations."""
    import numpy as np

    games = defaultdict(list)
    for m in matches:
        teams = (m["first_team"], m["second_team"])
        if m["match_result"] == "Result declared" and None not in teams and teams[0] != teams[1] and m["winner"] in teams:
            games[(m["match_type"], m["gender"])].append((m["winner"], teams[teams[0] == m["winner"]]))
    out = {}
    for kind, pairs in games.items():
        teams = sorted({t for p in pairs for t in p})
        n = len(teams)
        a = np.zeros((n, n))
        for winner, loser in pairs:
            a[teams.index(winner), teams.index(loser)] += 1
        wins, losses = a.sum(1), a.sum(0)
        a[:, losses == 0] = 1
        rating = np.linalg.solve(np.eye(n) - 0.85 * a / a.sum(0), np.full(n, 0.15 / n))
        out |= {(*kind, t): (int(w), int(lost), r) for t, w, lost, r in zip(teams, wins, losses, rating)}
    return out
