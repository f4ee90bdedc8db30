"""Brute-force reference implementations of the warehouse rules, evaluated row-wise and pairwise.

These cover logic that SQL cannot express, and share no code with the Spark jobs.
"""

import hashlib
import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import combinations
from statistics import median

from hirelake.queries.sql import build_statement
from tests.support import run_sql, read_table_rows

PAY = "salary_aed_monthly"
ATTRIBUTES = (
    "company_size_band",
    "is_mnc",
    "company_hq_country",
    "company_industry",
    "glassdoor_rating",
)
PEER_LEVELS = (
    ("title_normalized", "emirate", "seniority_band"),
    ("sector", "emirate", "seniority_band"),
    ("sector", "seniority_band"),
    ("sector",),
)
UPDATABLE_COLUMNS = (
    PAY,
    "salary_source",
    "enrichment_source",
    "completeness_score",
    "days_since_posted",
)


def fold(text):
    return (text or "").strip().lower()


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_columns(rows, columns, normalize=lambda value: value):
    return group_by_key(
        rows, lambda row: tuple(normalize(row[name]) for name in columns)
    )


def longest_common_subsequence(first, second):
    prev_row = [0] * (len(second) + 1)
    for first_char in first:
        row = [0]
        for j, second_char in enumerate(second):
            row.append(
                prev_row[j] + 1
                if first_char == second_char
                else max(row[-1], prev_row[j + 1])
            )
        prev_row = row
    return prev_row[-1]


@cache
def _words(text):
    normalized = " ".join(sorted((text or "").lower().split()))
    return normalized, {
        (char, i) for char, count in Counter(normalized).items() for i in range(count)
    }


@cache
def score(first, second, threshold):
    """Return the token-sort similarity of two texts, or 0 if it is below the threshold."""
    (first, first_chars), (second, second_chars) = _words(first), _words(second)
    total_length = len(first) + len(second)
    if (
        not first
        or not second
        or 200 * len(first_chars & second_chars) / total_length < threshold
    ):
        return 0
    similarity = 200 * longest_common_subsequence(first, second) / total_length
    return similarity if similarity >= threshold else 0


def find_best_match(text, candidates, column, order, threshold):
    """Return the best candidate and its score, or ``(None, 0)`` if none meets the threshold."""
    scored = [
        (candidate, score(text, candidate[column], threshold))
        for candidate in candidates
    ]
    qualifying = [
        (candidate, similarity) for candidate, similarity in scored if similarity
    ]
    return min(
        qualifying, key=lambda pair: (-pair[1], pair[0][order]), default=(None, 0)
    )


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def number(text):
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", (text or "").strip(), re.ASCII
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def parse_timestamp(text):
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    try:
        timestamp = datetime.fromisoformat(
            text if re.fullmatch(pattern, text or "") else ""
        )
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def has_plausible_reported_pay(job):
    return job["salary_source"] == "reported" and 2_000 <= (job[PAY] or 0) <= 200_000


def has_reported_pay(job):
    return job["salary_source"] == "reported" and (job[PAY] or 0) > 0


def join_benchmark_salaries(jobs, benchmarks):
    """Yield each job with its benchmark salary. ``jobs`` must already be ordered."""
    valid_benchmarks = [
        row for row in benchmarks if row["title_normalized"] is not None
    ]
    valid_benchmarks.sort(key=lambda row: row["row_no"])
    jobs_by_role = group_by_key(
        jobs, lambda job: (job["title_normalized"], job["seniority_band"])
    )
    for (title, band), role_jobs in jobs_by_role.items():
        candidates = [
            row for row in valid_benchmarks if row["seniority_band"] == band
        ] or valid_benchmarks
        if title is None or band is None:
            candidates = []
        exact_matches = [
            row for row in candidates if fold(row["title_normalized"]) == fold(title)
        ]
        fuzzy_match, _ = find_best_match(
            role_jobs[0]["title"], candidates, "title_normalized", "row_no", 65
        )
        benchmark = exact_matches[0] if exact_matches else fuzzy_match or {}
        salary = max(benchmark.get("median_aed_monthly") or 0, 0)
        updates = {
            "match_kind": (
                "exact" if exact_matches else "fuzzy" if fuzzy_match else "none"
            ),
            "row_no": benchmark.get("row_no"),
            PAY: round(salary),
            "salary_source": "imputed_benchmark" if salary else "missing",
        }
        yield from (job | updates for job in role_jobs)


def impute_salaries(jobs, benchmarks):
    """Impute unreported salaries from peers, then benchmarks. ``jobs`` must already be ordered."""
    missing_salary = {PAY: 0, "salary_source": "missing", "confidence_score": 0}
    jobs = [
        job | ({"confidence_score": 100} if has_reported_pay(job) else missing_salary)
        for job in jobs
    ]
    for level, keys in enumerate(PEER_LEVELS, start=1):
        for group_key, peers in group_by_columns(jobs, keys).items():
            peer_salaries = [job[PAY] for job in peers if job[PAY]]
            for job in peers:
                if peer_salaries and None not in group_key and not job[PAY]:
                    job[PAY] = round(median(peer_salaries))
                    job["salary_source"] = f"imputed_peer_L{level}"
                    job["confidence_score"] = 100 - 10 * level
    remaining = join_benchmark_salaries(
        [job for job in jobs if not job[PAY]], benchmarks
    )
    remaining = [
        job | {"confidence_score": 55 * (job["salary_source"] != "missing")}
        for job in remaining
    ]
    all_jobs = [job for job in jobs if job[PAY]] + remaining
    return [
        job | {"salary_imputed_flag": job["salary_source"] != "reported"}
        for job in all_jobs
    ]


class BruteForce:
    """Expected results for a directory of tables. Methods named after a query return its rows."""

    def __init__(self, data_dir):
        self.table = lambda name: read_table_rows(data_dir, name)
        rules = sorted(self.table("match_rules"), key=lambda rule: rule["rule_id"])
        self.rules = group_by_key(rules, lambda rule: rule["rule_set"])
        self.rates = {
            row["currency"]: row["rate"] for row in self.table("exchange_rates")
        }
        self.cache = {row["company_key"]: row for row in self.table("company_cache")}
        responses = sorted(
            self.table("registry_responses"), key=lambda row: -row["response_id"]
        )
        self.registry = {row["company_key"]: row["results"] for row in responses}
        self.jobs = sorted(self.table("jobs"), key=lambda job: job["job_id"])
        ordered_postings = run_sql(
            data_dir, build_statement("conform_feeds") + " ORDER BY source DESC, seq"
        )
        self.postings = [self._classified(posting) for posting in ordered_postings]

    def _hits(self, rule_set, text):
        text = text.lower()
        if rule_set in ("title", "seniority"):
            return [
                rule
                for rule in self.rules[rule_set]
                if re.search(rule["pattern"], text)
            ]
        return [rule for rule in self.rules[rule_set] if rule["pattern"] in text]

    def _label(self, rule_set, text, default=None):
        return next((rule["label"] for rule in self._hits(rule_set, text)), default)

    def _standard(self, title):
        return self._label("title", title, " ".join(title.split()).title() or "Unknown")

    def _classified(self, posting):
        title = posting["title"]
        city = posting["city"]
        description = posting["description"] or ""
        emirate_by_source = {
            "city_field": self._label("emirate", city),
            "freezone": self._label("free_zone", city),
            "description": self._label("emirate", description),
            "description_freezone": self._label("free_zone", description),
            "fallback_default": "Dubai",
        }
        emirate_source = next(filter(emirate_by_source.get, emirate_by_source))
        normalized_title = self._standard(title)
        content = "|".join(
            map(
                fold,
                (
                    normalized_title,
                    posting["company"],
                    emirate_by_source[emirate_source],
                ),
            )
        )
        skills = sorted({rule["label"] for rule in self._hits("skill", description)})
        return posting | {
            "description": description,
            "states_pay": fold(posting["salary_min"]) or fold(posting["salary_max"]),
            "salary_min": number(posting["salary_min"]),
            "salary_max": number(posting["salary_max"]),
            "posted_at": parse_timestamp(posting["posted_text"]),
            "emirate": emirate_by_source[emirate_source],
            "emirate_source": emirate_source,
            "title_normalized": normalized_title,
            "rule_id": next(
                (rule["rule_id"] for rule in self._hits("title", title)), None
            ),
            "sector": self._label("sector", f"{title} {description}", "Other"),
            "seniority_band": self._label("seniority", title, "Mid-Level"),
            "skills": skills,
            "skills_count": len(skills),
            "company_key": fold(posting["company"]),
            "content_hash": hashlib.md5(content.encode()).hexdigest(),
        }

    def _profile(self, key):
        profiles = self.table("company_profiles")
        profile, similarity = find_best_match(
            key, profiles, "company_name", "row_no", 85
        )
        return profile and profile | {
            "is_mnc": bool(profile["is_mnc"]),
            "score": similarity,
        }

    def _employer(self, key, cold=False):
        def build_entry(values, source):
            attributes = dict(zip(ATTRIBUTES, values, strict=True))
            return attributes | {"enrichment_source": source, "from_cache": False}

        if not key:
            return build_entry(("Unknown", False, "Unknown", "Unknown", None), "empty")
        if not cold and key in self.cache:
            return self.cache[key] | {"from_cache": True}
        if not cold and (profile := self._profile(key)):
            return build_entry(map(profile.get, ATTRIBUTES), "profiles_csv")
        is_mnc = bool(self._hits("multinational", key))
        size = self._label("company_size", key, "1000+" if is_mnc else "Unknown")
        hq_country = self._label("headquarters", key, "Unknown")
        registry_match = (
            None
            if cold
            else _get_nested_value(self.registry.get(key), "companies", 0, "company")
        )
        if registry_match is None:
            return build_entry((size, is_mnc, hq_country, "Unknown", None), "heuristic")
        country = _get_nested_value(registry_match, "registered_address", "country")
        industry = _get_nested_value(registry_match, "industry_codes", 0, "description")
        hq_country = hq_country if country in (None, "Unknown") else country
        values = (
            size,
            country != "AE",
            hq_country,
            "Unknown" if industry is None else industry,
            None,
        )
        return build_entry(values, "opencorporates+heuristic")

    def _first_per(self, column, postings):
        groups = group_by_key(postings, lambda posting: posting[column]).values()
        return [group[0] | {"dropped": len(group) - 1} for group in groups]

    def transformed(self, postings, cold_start_rates=None):
        as_of = max((posting["landed_at"] for posting in postings), default=None)
        deduplicated = self._first_per(
            "content_hash", self._first_per("job_id", postings)
        )
        parsed = [
            posting | _parse_reported_salary(posting, cold_start_rates or self.rates)
            for posting in deduplicated
        ]
        for job in impute_salaries(
            parsed, [] if cold_start_rates else self.table("salary_benchmarks")
        ):
            penalties = [
                job[PAY] == 0,
                (job["emirate_source"] == "fallback_default") / 2,
                not job["skills"],
                *(
                    job[name] in ("", "0", "0.0", "nan")
                    for name in ("company", "employment_type")
                ),
            ]
            job |= self._employer(job["company_key"], cold=bool(cold_start_rates))
            job["completeness_score"] = round(100 * (7 - sum(penalties)) / 7)
            job["days_since_posted"] = job["posted_at"] and max(
                (as_of - job["posted_at"]).days, 0
            )
            job["ingestion_timestamp"] = as_of
            yield {name: None if value == "" else value for name, value in job.items()}

    def loaded(self, batches):
        """Return the stored jobs after transforming and upserting each batch of postings."""
        stored = {job["job_id"]: job | {"outcome": "untouched"} for job in self.jobs}
        tag_counts = Counter(tag["job_id"] for tag in self.table("job_skills"))
        for job in (job for batch in batches for job in self.transformed(batch)):
            job_id, seen_at = job["job_id"], job["ingestion_timestamp"]
            if fold(job_id):
                outcome = "updated" if job_id in stored else "inserted"
                target = stored.setdefault(job_id, job | {"fetched_at": seen_at})
                target.update({name: job[name] for name in UPDATABLE_COLUMNS})
                target.update(last_seen_at=seen_at, outcome=outcome)
                tag_counts[job_id] = job["skills_count"] or tag_counts[job_id]
        return [
            job | {"tag_count": tag_counts[job_id]} for job_id, job in stored.items()
        ]

    def normalize_titles(self):
        return self.postings

    def classify_seniority(self):
        return self.postings

    def dedup_by_content(self):
        return self._first_per("content_hash", self._first_per("job_id", self.postings))

    def completeness_score(self):
        return self.transformed(self.postings)

    def explode_skill_tags(self):
        jobs = self.transformed(self.postings)
        return [job | {"skill": skill} for job in jobs for skill in job["skills"]]

    def backfill_landings(self):
        landings = group_by_key(self.postings, lambda posting: posting["landed_at"])
        return self.loaded(landings[landed_at] for landed_at in sorted(landings))

    def enrich_companies(self):
        lookup_employer = cache(self._employer)
        return [
            posting | lookup_employer(posting["company_key"])
            for posting in self.postings
        ]

    def match_company_profiles(self):
        keys = {posting["company_key"] for posting in self.postings}
        return [
            profile | {"company_key": key}
            for key in keys
            if (profile := self._profile(key))
        ]

    def stale_cache_audit(self):
        counts = Counter(fold(job["company"]) for job in self.jobs)
        for key, entry in self.cache.items():
            profile = self._profile(key) or entry
            if differing := sorted(
                name for name in ATTRIBUTES if entry[name] != profile[name]
            ):
                yield profile | entry | {
                    "differing": differing,
                    "stored_jobs": counts[key],
                }

    def restate_warehouse(self):
        tags_by_job = group_by_key(self.table("job_skills"), lambda tag: tag["job_id"])
        for job in self.table("jobs"):
            title = (job["title"] or "").strip()
            role = {
                "title_normalized": self._standard(title),
                "seniority_band": self._label("seniority", title, "Mid-Level"),
            }
            restated = job | role
            if profile := self._profile(fold(job["company"])):
                restated |= {name: profile[name] for name in ATTRIBUTES}
                restated["enrichment_source"] = "profiles_csv"
            yield restated | {
                "changed": sorted(name for name in job if restated[name] != job[name]),
                "tags_changed": sum(
                    tag | role != tag for tag in tags_by_job.get(job["job_id"], ())
                ),
            }

    def rule_hit_audit(self):
        for rule_set in ("title", "seniority", "sector"):
            template = "{title} {description}" if rule_set == "sector" else "{title}"
            hits = [
                self._hits(rule_set, template.format(**posting))
                for posting in self.postings
            ]
            match_counts = Counter(rule["rule_id"] for rules in hits for rule in rules)
            win_counts = Counter(rules[0]["rule_id"] for rules in hits if rules)
            for rule in self.rules[rule_set]:
                matches = match_counts[rule["rule_id"]]
                wins = win_counts[rule["rule_id"]]
                verdict = "active" if wins else "hidden" if matches else "unused"
                yield rule | {
                    "rows_matched": matches,
                    "rows_won": wins,
                    "verdict": verdict,
                }

    def unmatched_titles(self):
        unmatched = [
            row for row in self.postings if row["title"] and row["rule_id"] is None
        ]
        for (title,), group in group_by_columns(
            unmatched, ["title_normalized"]
        ).items():
            employer_count = len({row["company_key"] for row in group} - {""})
            yield {
                "title_normalized": title,
                "records": len(group),
                "employers": employer_count,
            }

    def pay_rejection_audit(self):
        def get_outcome(posting):
            reasons = {
                "accepted": _parse_reported_salary(posting, self.rates)[PAY],
                "not_stated": not posting["states_pay"],
                "unreadable": posting["salary_min"] is posting["salary_max"] is None,
                "no_rate": not self.rates.get(posting["salary_currency"]),
            }
            return next(filter(reasons.get, reasons), "out_of_range")

        audited = [
            posting | {"outcome": get_outcome(posting)} for posting in self.postings
        ]
        groups = group_by_columns(
            audited, ["source", "salary_currency", "outcome"]
        ).values()
        return [group[0] | {"records": len(group)} for group in groups]

    def feed_to_top_skills(self):
        as_of = max((posting["landed_at"] for posting in self.postings), default=None)
        deduplicated = self._first_per("job_id", self.postings)
        demand = Counter(
            skill for posting in deduplicated for skill in posting["skills"]
        )
        for skill in sorted(demand, key=lambda skill: (-demand[skill], skill))[:50]:
            rows = [posting for posting in deduplicated if skill in posting["skills"]]
            salaries = [
                pay
                for row in rows
                if (pay := _parse_reported_salary(row, self.rates)[PAY])
            ]
            ages = [
                (as_of - row["posted_at"]) / timedelta(1)
                for row in rows
                if row["posted_at"]
            ]
            last_30d = sum(age <= 30 for age in ages)
            prior_30d = sum(30 <= age <= 60 for age in ages)
            emirates = Counter(row["emirate"] for row in rows)
            yield {
                "skill": skill,
                "demand_count": len(rows),
                "emirate_spread": len(emirates),
                "sector_spread": len({row["sector"] for row in rows}),
                "seniority_spread": len({row["seniority_band"] for row in rows}),
                "avg_salary_aed": (
                    math.floor(sum(salaries) / len(salaries) + 0.5)
                    if salaries
                    else None
                ),
                "demand_last_30d": last_30d,
                "demand_prior_30d": prior_30d,
                "trend_direction": ("Stable", "Rising", "Falling")[
                    (last_30d > prior_30d) - (last_30d < prior_30d)
                ],
                "emirate": max(sorted(emirates), key=emirates.get),
            }

    def fuzzy_cross_feed_matches(self):
        valid_postings = [
            row for row in self._first_per("job_id", self.postings) if row["company"]
        ]
        for group in group_by_key(
            valid_postings, lambda row: (row["company_key"], row["emirate"])
        ).values():
            feeds = group_by_key(group, lambda row: row["source"])
            for nested in feeds["adzuna"]:
                flat, similarity = find_best_match(
                    nested["title"], feeds["jsearch"], "title", "seq", 85
                )
                if flat:
                    yield nested | {
                        "matched_job_id": flat["job_id"],
                        "score": similarity,
                    }

    def stream_cross_feed_matches(self):
        valid_postings = [
            row
            for row in self.postings
            if row["company"]
            and row["posted_at"]
            and fold(row["job_id"].removeprefix("adzuna_"))
        ]
        candidates_by_job = defaultdict(list)
        for group in group_by_key(
            valid_postings, lambda row: row["content_hash"]
        ).values():
            for flat, nested in combinations(group, 2):
                lag = nested["posted_at"] - flat["posted_at"]
                if flat["source"] != nested["source"] and abs(lag) <= timedelta(days=7):
                    seconds = int(lag.total_seconds())
                    match = nested | {
                        "matched_job_id": flat["job_id"],
                        "lag_seconds": seconds,
                    }
                    candidates_by_job[nested["job_id"]].append(
                        (abs(lag), flat["seq"], nested["seq"], match)
                    )
        return [min(candidates)[-1] for candidates in candidates_by_job.values()]

    def benchmark_fill(self):
        unreported = [job for job in self.jobs if not has_reported_pay(job)]
        return join_benchmark_salaries(unreported, self.table("salary_benchmarks"))

    def impute_salary_cascade(self):
        return impute_salaries(self.jobs, self.table("salary_benchmarks"))

    def imputation_funnel(self):
        jobs = self.impute_salary_cascade()
        labels = [
            "reported",
            *(f"imputed_peer_L{n}" for n in (1, 2, 3, 4)),
            "imputed_benchmark",
        ]
        for step, (label, keys) in enumerate(
            zip(labels, [(), *PEER_LEVELS, ()], strict=True)
        ):
            filled_jobs = [
                job for job in jobs if job["salary_source"] in labels[: step + 1]
            ]
            groups = {tuple(map(job.get, keys)) for job in filled_jobs}
            yield {
                "step": step,
                "salary_source": label,
                "jobs_filled": sum(job["salary_source"] == label for job in jobs),
                "jobs_left": len(jobs) - len(filled_jobs),
                "peer_groups": (
                    sum(None not in group for group in groups) if keys else None
                ),
            }

    def employer_alias_groups(self):
        counts = Counter(filter(None, (fold(job["company"]) for job in self.jobs)))
        edges = [
            pair for pair in combinations(counts, 2) if score.__wrapped__(*pair, 85)
        ]
        for key, group in connected_components(counts, edges).items():
            yield {
                "company_key": key,
                "job_count": counts[key],
                "canonical_key": max(sorted(group), key=counts.get),
                "group_names": len(group),
                "group_jobs": sum(map(counts.get, group)),
            }

    def vacancy_groups(self):
        edges = []
        for apply_link, jobs in group_by_key(
            self.jobs, lambda job: job["apply_link"]
        ).items():
            edges += [
                (jobs[0]["job_id"], job["job_id"]) for job in jobs if fold(apply_link)
            ]
        columns = ("title_normalized", "company", "emirate")
        dated_jobs = [job for job in self.jobs if job["posted_at"]]
        for content_key, jobs in group_by_columns(dated_jobs, columns, fold).items():
            edges += [
                (left["job_id"], right["job_id"])
                for left, right in combinations(jobs, 2)
                if all(content_key)
                and abs(left["posted_at"] - right["posted_at"]) <= timedelta(30)
            ]
        posted_at_by_job = {job["job_id"]: job["posted_at"] for job in self.jobs}
        for job_id, group in connected_components(posted_at_by_job, edges).items():
            timestamps = list(filter(None, map(posted_at_by_job.get, group)))
            yield {
                "job_id": job_id,
                "vacancy_id": min(group),
                "postings": len(group),
                "first_posted_at": min(timestamps, default=None),
                "last_posted_at": max(timestamps, default=None),
            }


def _get_nested_value(value, *keys):
    for key in keys:
        value = value[key] if value else None
    return value


def _parse_reported_salary(posting, rates):
    low = posting["salary_min"] or 0
    high = posting["salary_max"] or 0
    salary_aed = ((low + high) / 2 if high > 0 else low) / (
        rates.get(posting["salary_currency"]) or math.inf
    )
    salary_aed /= 12 if salary_aed > 50_000 else 1
    return {
        PAY: round(salary_aed) if 1_000 <= salary_aed <= 250_000 else 0,
        "salary_source": "reported",
    }
