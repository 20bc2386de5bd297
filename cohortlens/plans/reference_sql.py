"""Reference SQL (DuckDB dialect) stating what the named reports return.

Each constant is a complete query over views named after the clinic tables
(``patient``, ``visit``, ``visitstandard``, ``investigation``, ``code``,
``arvpatient``, ``visitscreening``, ``registry``, ``lftcntr``). They are an
independent rendering of the study rules, used by the tests to check the Spark
operators; they run on one machine and are not part of any job.
"""

from __future__ import annotations

# Study constants: HCV rapid and confirmation codes, threshold, cutoff, wait before cure.
RAPID = "234, 235, 237, 239, 240"
CONFIRMATION = "376, 378, 379, 380"
HCV = RAPID + ", " + CONFIRMATION
THRESHOLD = "25"
CUTOFF = "DATE '2024-12-31'"
CURE_WAIT_DAYS = "84"

_WS = r"'[\s\x0B\x{85}\p{Z}]+'"
_PLAIN = r"'^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$'"


def squished(x: str) -> str:
    return f"trim(regexp_replace({x}, {_WS}, ' ', 'g'))"


def compact(x: str) -> str:
    return f"regexp_replace({squished(x)}, '[ ,]', '', 'g')"


def lowered(x: str) -> str:
    return f"lower({compact(x)})"


def cleaned(x: str) -> str:
    return f"replace({lowered(x)}, '1b', '')"


def screening_token(x: str) -> str:
    c = cleaned(x)
    runs = f"regexp_extract_all({c}, '[0-9]+')"
    return (f"(CASE WHEN contains({c}, 'ml') THEN (CASE WHEN len({runs}) = 1 THEN {runs}[1] END) "
            f"ELSE {compact(x)} END)")


def confirmation_token(x: str) -> str:
    c = cleaned(x)
    return (f"(CASE WHEN contains({c}, 'ml') OR regexp_matches({c}, '[0-9]') "
            f"THEN nullif(regexp_extract({c}, '[0-9]+'), '') ELSE {c} END)")


def token_class(t: str) -> str:
    pos = (f"(contains({t}, 'po') OR contains({t}, 'დად') OR contains({t}, 'პოზ') OR contains({t}, '+') "
           f"OR coalesce(CASE WHEN regexp_matches({t}, {_PLAIN}) THEN TRY_CAST({t} AS DOUBLE) > {THRESHOLD} END, "
           f"false))")
    return f"(CASE WHEN {pos} THEN 'Pozitive' ELSE 'Negative' END)"


def label3(cond: str, yes: str, no: str) -> str:
    return f"(CASE WHEN {cond} THEN '{yes}' WHEN NOT ({cond}) THEN '{no}' END)"


def anniversary(s: str, k: str) -> str:
    return f"(make_date(CAST(year({s}) + {k} AS BIGINT), month({s}), 1) + CAST(day({s}) - 1 AS INTEGER))"


PATIENTS = """
pat AS (
  SELECT *,
    CASE WHEN genderid IS NULL THEN NULL WHEN genderid = 4 THEN 'M' ELSE 'F' END AS sex,
    CASE WHEN transferid IS NULL THEN 'gg' WHEN transferid = 47 THEN 'IDU' WHEN transferid = 48 THEN 'HETERO'
         WHEN transferid = 49 THEN 'HOMO' ELSE 'hhh' END AS route,
    CAST(2024 - year(birthdate) AS INTEGER) AS age
  FROM patient),
pats AS (
  SELECT *,
    CASE WHEN age > 0 AND age <= 39 THEN '<40' WHEN age > 39 AND age <= 49 THEN '40-49'
         WHEN age > 49 AND age <= 59 THEN '50-59' WHEN age > 59 AND age <= 1000 THEN '60+' END AS agegr
  FROM pat)"""

LABS = """
labs AS (
  SELECT DISTINCT p.regnum AS id, p.pin AS pn, CAST(s.startdate AS DATE) AS labdate, s.result_num AS rslt,
    s.result AS rslttxt, s.investigationid AS vid, i.name AS vnm, s.centerid AS labcenter
  FROM patient p JOIN visit v ON p.patientid = v.patientid
  JOIN visitstandard s ON v.visitid = s.visitid
  JOIN investigation i ON s.investigationid = i.investigationid)"""

_SCR_ORDER = ("labdate IS NULL, labdate NULLS FIRST, vid NULLS FIRST, rslttxt NULLS FIRST, "
              "labcenter NULLS FIRST, patientid NULLS FIRST")
_CONF_ORDER = "labdate NULLS FIRST, vid NULLS FIRST, rslttxt NULLS FIRST, labcenter NULLS FIRST, patientid NULLS FIRST"

SCREENING = f"""
scr_pairs AS (
  SELECT e.*, {token_class(screening_token('e.rslttxt'))} AS class,
    p.patientid, p.pin, p.sex, p.route, p.regdate, p.deathdate
  FROM labs e JOIN pats p ON p.regnum = e.id
  WHERE e.rslttxt IS NOT NULL AND e.vid IN ({HCV})),
scr0 AS (
  SELECT id,
    first(pin ORDER BY {_SCR_ORDER}) AS pinf,
    last(sex ORDER BY {_SCR_ORDER}) AS gender,
    last(route ORDER BY {_SCR_ORDER}) AS rrt,
    first(vid ORDER BY {_SCR_ORDER}) AS fvid,
    CASE WHEN count(labdate) = count(*) THEN min(labdate) END AS mlbdt,
    first(class ORDER BY {_SCR_ORDER}) AS fnrslt,
    last(vid ORDER BY {_SCR_ORDER}) AS lvid,
    CASE WHEN count(labdate) = count(*) THEN max(labdate) END AS maxlbdt,
    last(class ORDER BY {_SCR_ORDER}) AS lsrslt,
    CASE WHEN bool_or(class = 'Pozitive') THEN 'Pozitive' ELSE 'Negative' END AS ever_positive,
    last(regdate ORDER BY {_SCR_ORDER}) AS patregdate,
    last(deathdate ORDER BY {_SCR_ORDER}) AS lddate,
    last(labcenter ORDER BY {_SCR_ORDER}) AS lbcntr
  FROM scr_pairs GROUP BY id),
screening AS (
  SELECT id, pinf, gender, rrt, fvid, mlbdt, fnrslt, lvid, maxlbdt, lsrslt,
    CASE WHEN fnrslt = 'Pozitive' AND lsrslt = 'Negative' THEN 'BecameNeg' ELSE fnrslt END AS hcvbecomenegative,
    CASE WHEN fnrslt = 'Negative' AND lsrslt = 'Pozitive' THEN 'BecamePoz' ELSE fnrslt END AS hcvbecomepozitive,
    ever_positive, patregdate, lddate, lbcntr
  FROM scr0)"""


def confirmation_ctes(strict: bool = False) -> str:
    link = "p.pin = r.PID" if strict else "p.pin IS NOT DISTINCT FROM r.PID"
    missing = "AND e.rslttxt IS NOT NULL" if strict else ""
    return f"""
conf_ev AS (
  SELECT e.*, {confirmation_token('e.rslttxt')} AS token
  FROM labs e WHERE e.vid IN ({CONFIRMATION}) AND e.labdate < {CUTOFF} {missing}),
resp0 AS (
  SELECT e.*, {token_class('e.token')} AS class, p.patientid, p.pin, p.sex, p.route, p.age, p.agegr,
    coalesce(r.EndDateEarly, r.EndDateLate, r.End_Date) AS enddate
  FROM conf_ev e JOIN pats p ON p.regnum = e.id
  LEFT JOIN registry r ON {link}),
resp AS (
  SELECT *, date_diff('day', enddate, labdate) / 7.0 AS weeks,
    coalesce(date_diff('day', enddate, labdate) / 7.0 >= 12 AND class = 'Negative', false) AS is_svr12,
    labdate > enddate AS post_treatment
  FROM resp0),
conf0 AS (
  SELECT id,
    first(pin ORDER BY {_CONF_ORDER}) AS pinf,
    last(sex ORDER BY {_CONF_ORDER}) AS gender,
    last(route ORDER BY {_CONF_ORDER}) AS rrt,
    min(labdate) AS mlbdt,
    first(class ORDER BY {_CONF_ORDER}) AS fnrslt,
    max(labdate) AS maxlbdt,
    last(age ORDER BY {_CONF_ORDER}) AS age,
    last(class ORDER BY {_CONF_ORDER}) AS lsrslt,
    last(agegr ORDER BY {_CONF_ORDER}) AS agegrl,
    CASE WHEN bool_or(class = 'Pozitive') THEN 'Pozitive' ELSE 'Negative' END AS ever_positive,
    CASE WHEN bool_or(is_svr12) THEN 'SVR12' ELSE 'No SVR12' END AS SVR12,
    min(CASE WHEN is_svr12 THEN labdate END) AS SVR12_date,
    last(labcenter ORDER BY {_CONF_ORDER}) AS lbcntr,
    last(token ORDER BY {_CONF_ORDER}) AS lsrslt1
  FROM resp GROUP BY id),
confirmation AS (
  SELECT id, pinf, gender, rrt, mlbdt, fnrslt, maxlbdt, age, lsrslt,
    CASE WHEN fnrslt = 'Pozitive' AND lsrslt = 'Negative' THEN 'BecameNeg' ELSE fnrslt END AS hcvbecomenegative,
    CASE WHEN fnrslt = 'Negative' AND lsrslt = 'Pozitive' THEN 'BecamePoz' ELSE fnrslt END AS hcvbecomepozitive,
    agegrl, ever_positive, SVR12, SVR12_date, lbcntr, lsrslt1,
    CASE WHEN coalesce(maxlbdt > SVR12_date, false) THEN 'REinftested' ELSE 'Not reinftested' END AS REinftested
  FROM conf0)"""


def cascade_ctes(strict: bool = False) -> str:
    link = "s.pinf = r.PID" if strict else "s.pinf IS NOT DISTINCT FROM r.PID"
    ep = "(s.ever_positive = 'Pozitive' OR r.EverPos = 'Yes')"
    ev = "(c.ever_positive = 'Pozitive' OR r.EverViremic = 'Yes')"
    svr = "(r.SVRCheckLate = 'SVR Achieved' OR c.hcvbecomenegative = 'BecameNeg')"
    done = "(r.CompletedTreatmentLate = 'Complete' OR r.CompletedTreatmentEarly = 'Complete')"
    a_n = anniversary("SVR12_date", "n")
    a_n1 = anniversary("SVR12_date", "n + 1")
    return f"""
cascade AS (
  SELECT s.id, s.ever_positive AS ever_positive_scrn, s.gender AS sex, s.rrt AS trrt,
    c.ever_positive AS ever_positive_conf, c.maxlbdt AS maxlbdt_conf, c.lsrslt AS lsrslt_conf,
    c.SVR12, c.SVR12_date, c.age, c.agegrl, c.REinftested,
    {label3(ep, 'Pozitive', 'Negative')} AS ever_positive_all,
    {label3(ev, 'Pozitive', 'Negative')} AS ever_viremic_all,
    {label3(svr, 'SVR', 'Negative')} AS SRV_Final,
    {label3(done, 'Complete', 'NotComplete')} AS HCVtrt_Final,
    coalesce(r.TreatmentStartDateEarly, r.TreatmentStartDateLate) AS HCVtrtStdateF,
    coalesce(r.EndDateEarly, r.EndDateLate, r.End_Date) AS HCVtrtEnddateF,
    coalesce(r.EndDateEarly, r.EndDateLate, r.End_Date) + {CURE_WAIT_DAYS} AS HCVSVR12beanch, r.Genotype
  FROM screening s LEFT JOIN confirmation c ON s.id = c.id
  LEFT JOIN registry r ON {link}),
cured0 AS (
  SELECT *, year(maxlbdt_conf) - year(SVR12_date) AS g FROM cascade WHERE SVR12 = 'SVR12'),
cured1 AS (
  SELECT *, CASE WHEN {anniversary('SVR12_date', 'g')} > maxlbdt_conf THEN g - 1 ELSE g END AS n FROM cured0),
cohort AS (
  SELECT id, SVR12, HCVtrtEnddateF, HCVSVR12beanch, maxlbdt_conf,
    round(n + date_diff('day', {a_n}, maxlbdt_conf) / date_diff('day', {a_n}, {a_n1}), 1) AS followup_time_years,
    HCVtrt_Final, lsrslt_conf, sex, trrt, agegrl, age, REinftested, Genotype
  FROM cured1)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


def study_ctes(strict: bool = False) -> str:
    return with_ctes(PATIENTS, LABS, SCREENING, confirmation_ctes(strict), cascade_ctes(strict))


COHORT = "id, SVR12, HCVtrtEnddateF, HCVSVR12beanch, maxlbdt_conf, followup_time_years, HCVtrt_Final, " \
         "lsrslt_conf, sex, trrt, agegrl, age, REinftested"


def incidence_select(source: str, where: str = "TRUE", group: str | None = None) -> str:
    py = "CAST(coalesce(sum(CAST(followup_time_years AS DECIMAL(30,6))), 0) AS DOUBLE)"
    ev = "CAST(count_if(lsrslt_conf = 'Pozitive') AS BIGINT)"
    head = f"{group}, " if group else ""
    tail = f" GROUP BY {group}" if group else ""
    return (f"SELECT {head}CAST(count(*) AS BIGINT) AS rows, {ev} AS events, {py} AS person_years, "
            f"{ev} / nullif({py}, 0) * 100 AS incidence_rate FROM {source} WHERE {where}{tail}")


def median_iqr_select(col: str, mname: str, iname: str, where: str = "TRUE", extra: str = "") -> str:
    q = f"quantile_cont({col}, [0.25, 0.5, 0.75])"
    return (f", src AS (SELECT * FROM cohort WHERE {where}), "
            f"q AS (SELECT CASE WHEN count({col}) = count(*) THEN {q} END AS q FROM src) "
            f"SELECT src.*{extra}, q.q[2] AS {mname}, q.q[3] - q.q[1] AS {iname} FROM src, q")


def per_patient_ctes() -> str:
    rank = "CASE HCVtrt_Final WHEN 'Complete' THEN 0 WHEN 'NotComplete' THEN 1 ELSE 2 END"
    return (f", ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY HCVtrtEnddateF NULLS LAST, "
            f"{rank}) AS rn FROM cohort), per_patient AS (SELECT {COHORT} FROM ranked WHERE rn = 1) ")


STUDY = study_ctes()
LAB_EVENTS = with_ctes(LABS) + "SELECT * FROM labs"
SCREENING_SUMMARY = STUDY + "SELECT * FROM screening"
CONFIRMATION_SUMMARY = STUDY + "SELECT * FROM confirmation"
TREATMENT_RESPONSE_TESTS = (STUDY + "SELECT id, labdate, vid, rslttxt, class, enddate, weeks, is_svr12, "
                            "post_treatment FROM resp")
CARE_CASCADE = (STUDY + "SELECT id, ever_positive_all, ever_viremic_all, SRV_Final, HCVtrt_Final, HCVtrtStdateF, "
                "HCVtrtEnddateF, HCVSVR12beanch FROM cascade")
CURED_COHORT = STUDY + "SELECT * FROM cohort"
CURED_COHORT_STRICT = study_ctes(strict=True) + "SELECT * FROM cohort"
REINFECTION_INCIDENCE = STUDY + incidence_select("cohort")
REINFECTION_INCIDENCE_RETESTED = STUDY + incidence_select("cohort", "REinftested = 'REinftested'")
CURED_COHORT_PER_PATIENT = STUDY.rstrip() + per_patient_ctes() + "SELECT * FROM per_patient"
REINFECTION_INCIDENCE_PER_PATIENT = STUDY.rstrip() + per_patient_ctes() + incidence_select("per_patient")
INCIDENCE_BY_TREATMENT_YEAR = STUDY.rstrip() + ", ty AS (SELECT *, CAST(year(HCVtrtEnddateF) AS INTEGER) AS ty " \
                              "FROM cohort) " + incidence_select("ty", group="ty")
INCIDENCE_BY_STRATUM = STUDY + " UNION ALL ".join(
    incidence_select(f"(SELECT *, '{c}' AS stratifier, CAST({c} AS VARCHAR) AS value FROM cohort)",
                     group="stratifier, value") for c in ("sex", "trrt", "agegrl"))
INCIDENCE_COHORT_EXPORTS = STUDY.rstrip() + f""",
tot_all AS ({incidence_select('cohort')}),
tot_re AS ({incidence_select('cohort', "REinftested = 'REinftested'")})
SELECT 'all' AS population, c.*, t.events AS total_events, t.person_years AS total_person_years, t.incidence_rate
FROM cohort c, tot_all t
UNION ALL
SELECT 'retested', c.*, t.events, t.person_years, t.incidence_rate
FROM cohort c, tot_re t WHERE c.REinftested = 'REinftested'"""
COHORT_WITHOUT_EMIGRANTS = STUDY + "SELECT * FROM cohort WHERE id NOT IN (SELECT id FROM lftcntr)"
REGISTRY_ONLY_POSITIVES = STUDY + ("SELECT id FROM cascade WHERE ever_positive_all = 'Pozitive' "
                                   "AND ever_positive_scrn <> 'Pozitive'")
RETESTED_BY_SEX = STUDY + ("SELECT sex, CAST(count(*) AS BIGINT) AS n FROM cohort "
                           "WHERE REinftested = 'REinftested' GROUP BY sex")
CARE_CASCADE_COUNTS = STUDY + ("SELECT ever_positive_all, ever_viremic_all, SRV_Final, HCVtrt_Final, "
                               "CAST(count(*) AS BIGINT) AS n FROM cascade GROUP BY ALL")
FIRST_TEST_CODE_COUNTS = STUDY + "SELECT fvid, CAST(count(*) AS BIGINT) AS n FROM screening GROUP BY fvid"
EVER_POSITIVE_COUNTS = STUDY + "SELECT ever_positive, CAST(count(*) AS BIGINT) AS n FROM screening GROUP BY ALL"
RETEST_STATUS_COUNTS = STUDY + "SELECT REinftested, CAST(count(*) AS BIGINT) AS n FROM confirmation GROUP BY ALL"
RESULT_TRANSITION_COUNTS = STUDY + ("SELECT hcvbecomenegative, hcvbecomepozitive, CAST(count(*) AS BIGINT) AS n "
                                    "FROM confirmation GROUP BY ALL")
AGE_MEDIAN_IQR = STUDY.rstrip() + median_iqr_select(
    "age", "agemdn", "ageIQR", extra=", CAST(year(src.HCVtrtEnddateF) AS INTEGER) AS ty")
FOLLOWUP_MEDIAN_IQR = STUDY.rstrip() + median_iqr_select("followup_time_years", "reinfmdnflwpd", "reinfflwpIQR")
FOLLOWUP_MEDIAN_IQR_REINFECTED = STUDY.rstrip() + median_iqr_select(
    "followup_time_years", "reinfmdnflwpd", "reinfflwpIQR", where="lsrslt_conf = 'Pozitive'")
UNCONFIRMED_SCREEN_POSITIVES = STUDY + (
    f"SELECT id, pinf, gender, rrt, mlbdt, maxlbdt FROM screening WHERE ever_positive = 'Pozitive' "
    f"AND id NOT IN (SELECT id FROM labs WHERE vid IN ({CONFIRMATION}) AND id IS NOT NULL)")
_DETECTIONS = STUDY.rstrip() + """,
cured AS (SELECT id, SVR12_date FROM confirmation WHERE SVR12_date IS NOT NULL),
later AS (SELECT r.*, c.SVR12_date AS cure FROM resp r JOIN cured c ON r.id = c.id
          WHERE r.labdate > c.SVR12_date AND r.class = 'Pozitive')"""
_DETECTION = f"""SELECT id, min(cure) AS SVR12_date, first(labdate ORDER BY {_CONF_ORDER}) AS detect_date,
  CAST(date_diff('day', min(cure), first(labdate ORDER BY {_CONF_ORDER})) AS INTEGER) AS days_to_detect,
  first(token ORDER BY {_CONF_ORDER}) AS token
FROM later GROUP BY id"""
FIRST_DETECTION_AFTER_CURE = f"{_DETECTIONS} {_DETECTION}"
REINFECTION_FREE_SURVIVAL = f"""{_DETECTIONS}, detections AS ({_DETECTION}),
times AS (
  SELECT DISTINCT c.id, date_diff('day', f.SVR12_date, coalesce(d.detect_date, c.maxlbdt_conf)) AS days,
    d.id IS NOT NULL AS event
  FROM cohort c JOIN confirmation f ON f.id = c.id LEFT JOIN detections d ON d.id = c.id),
by_day AS (SELECT days, count(*) AS leaving, count_if(event) AS events FROM times GROUP BY days),
steps AS (SELECT *, sum(leaving) OVER (ORDER BY days DESC) AS at_risk FROM by_day)
SELECT CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, CAST(events AS BIGINT) AS events,
  CAST(leaving - events AS BIGINT) AS censored, product(1 - events / at_risk) OVER (ORDER BY days) AS survival
FROM steps"""

VISIT_HISTORY = """SELECT DISTINCT p.regnum AS id, CAST(v.visitdate AS DATE) AS vdate, v.patstatustid AS vstatus,
  v.visitcenterid AS vcntr, v.tocenterid AS tocntr, v.patient_weight AS pweight, v.patient_heigth AS pheight,
  v.doctorid AS vdoctor, v.createdate, v.personellid
FROM patient p JOIN visit v ON p.patientid = v.patientid"""
VISIT_HISTORY_FILTERED = VISIT_HISTORY + """
WHERE v.patstatustid <> 251 AND v.visitdate < TIMESTAMP '2019-01-01' AND p.regdate < DATE '2019-01-01'"""
HIV_MARKER_EVENTS = """SELECT DISTINCT p.regnum AS id, p.pin AS pn, CAST(s.startdate AS DATE) AS labdate,
  s.result_num AS rslt, s.result AS rslttxt, s.investigationid AS vid, i.name AS vnm, s.centerid AS labcenter
FROM patient p JOIN visit v ON p.patientid = v.patientid
JOIN visitstandard s ON v.visitid = s.visitid
JOIN investigation i ON s.investigationid = i.investigationid
WHERE s.investigationid IN (151, 157) AND s.result_num IS NOT NULL AND s.startdate < TIMESTAMP '2019-02-01'
  AND p.regdate < DATE '2019-01-01'"""
DISPENSING_HISTORY = """SELECT p.regnum AS id, c.code AS comb, CAST(a.arvgetdate AS DATE) AS arvgdate,
  a.createdate AS arvcrdate, a.arvstatusid AS arvst, a.personellid AS prscode, a.arvcombinationid AS cid,
  a.by_effects AS rigi, a.docvisittypeid AS arvcenter
FROM patient p JOIN arvpatient a ON p.patientid = a.patientid JOIN code c ON a.arvcombinationid = c.codeid"""
VACCINATION_SCREENINGS = """SELECT DISTINCT p.regnum, CAST(s.screeningdate AS DATE) AS scrd, s.result, s.vaccinationid
FROM patient p JOIN visit v ON p.patientid = v.patientid JOIN visitscreening s ON v.visitid = s.visitid
JOIN code c ON s.vaccinationid = c.codeid WHERE s.vaccinationid = 149"""
HCV_TEST_PANELS = f"""SELECT CASE WHEN investigationid IN ({RAPID}) THEN 'rapid' ELSE 'confirmation' END AS panel,
  investigationid, name FROM investigation WHERE investigationid IN ({HCV})"""
LAB_EVENTS_QUARANTINE = """SELECT s.visitid, s.investigationid, s.startdate, s.result_num, s.result, s.centerid,
  CASE WHEN v.visitid IS NULL THEN 'no_visit' WHEN p.patientid IS NULL THEN 'no_patient' ELSE 'unknown_test' END AS reason
FROM visitstandard s LEFT JOIN visit v ON s.visitid = v.visitid
LEFT JOIN patient p ON v.patientid = p.patientid
LEFT JOIN investigation i ON s.investigationid = i.investigationid
WHERE v.visitid IS NULL OR p.patientid IS NULL OR i.investigationid IS NULL"""
PATIENT_DEMOGRAPHICS = with_ctes(PATIENTS) + "SELECT patientid, regnum, sex, route, age, agegr FROM pats"
ELIGIBLE_PATIENTS = """SELECT patientid, regnum FROM patient WHERE regnum IS NOT NULL
  AND regdate >= DATE '2014-01-01' AND regdate < DATE '2019-01-01'
  AND (deathfixdate IS NULL OR deathfixdate < DATE '2015-12-31') AND regionid <> 1 AND length(pin) = 11"""
MINORS = """SELECT regnum, fname, lname, birthdate, CAST(2024 - year(birthdate) AS INTEGER) AS age FROM patient
WHERE regnum IS NOT NULL AND 2024 - year(birthdate) < 18"""
PERSONAL_NUMBER_CHECK = "SELECT patientid, regnum, pin, length(pin) = 11 AS pin_ok FROM patient"
PAD_REGISTRATION_NUMBERS = """SELECT patientid, regnum,
  CASE WHEN length(CAST(regnum AS VARCHAR)) < 7 THEN lpad(CAST(regnum AS VARCHAR), 7, '0')
       ELSE CAST(regnum AS VARCHAR) END AS padded
FROM patient WHERE regnum IS NOT NULL"""
NORMALIZE_RESULT_TEXT = (f"SELECT result, {squished('result')} AS squished, {compact('result')} AS compact, "
                         f"{lowered('result')} AS lowered, {cleaned('result')} AS cleaned "
                         f"FROM (SELECT DISTINCT result FROM visitstandard WHERE result IS NOT NULL)")
CLASSIFY_SCREENING_RESULTS = (f"SELECT result, token, {token_class('token')} AS class FROM "
                              f"(SELECT result, {screening_token('result')} AS token FROM "
                              f"(SELECT DISTINCT result FROM visitstandard WHERE result IS NOT NULL))")
CLASSIFY_CONFIRMATION_RESULTS = (f"SELECT result, token, {token_class('token')} AS class FROM "
                                 f"(SELECT result, {confirmation_token('result')} AS token FROM "
                                 f"(SELECT DISTINCT result FROM visitstandard))")
RESULT_RULE_DISAGREEMENT = f"""SELECT * FROM (
  SELECT result, {token_class(screening_token('result'))} AS screening_class,
    {token_class(confirmation_token('result'))} AS confirmation_class, CAST(count(*) AS BIGINT) AS n
  FROM visitstandard WHERE investigationid IN ({HCV}) AND result IS NOT NULL GROUP BY result)
WHERE screening_class <> confirmation_class"""
RESULT_DIGITS_ONLY = ("SELECT result, regexp_replace(result, '[^0-9]', '', 'g') AS digits "
                      "FROM (SELECT DISTINCT result FROM visitstandard WHERE result IS NOT NULL)")
NA_STRINGS_TO_NULL = """SELECT visitid, investigationid, startdate, result_num,
  CASE WHEN result IN ('', 'NA') THEN NULL ELSE result END AS result, centerid FROM visitstandard"""
DUPLICATE_REGISTRATIONS = """WITH e AS (
  SELECT patientid, 'regnum' AS key, CAST(regnum AS VARCHAR) AS value FROM patient WHERE regnum IS NOT NULL
  UNION ALL SELECT patientid, 'pin', pin FROM patient WHERE pin IS NOT NULL),
pairs AS (SELECT a.patientid AS patientid_a, b.patientid AS patientid_b, a.key
  FROM e a JOIN e b ON a.key = b.key AND a.value = b.value AND a.patientid < b.patientid)
SELECT patientid_a, patientid_b, CASE WHEN count(DISTINCT key) > 1 THEN 'both' ELSE min(key) END AS shared
FROM pairs GROUP BY ALL"""
REGISTRY_DUPLICATE_COURSES = """SELECT PID, CAST(sum(c) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS n_distinct FROM (
  SELECT PID, EverPos, EverViremic, SVRCheckLate, CompletedTreatmentEarly, CompletedTreatmentLate,
    TreatmentStartDateEarly, TreatmentStartDateLate, EndDateEarly, EndDateLate, End_Date, Genotype, count(*) AS c
  FROM registry GROUP BY ALL) GROUP BY PID HAVING sum(c) >= 2"""
UNLINKED_REGISTRY_ROWS = """SELECT r.* FROM registry r
WHERE NOT EXISTS (SELECT 1 FROM patient p WHERE p.pin = r.PID)"""
PATIENT_IDENTITY_LINKS = """WITH RECURSIVE e AS (
  SELECT patientid, 'r' || CAST(regnum AS VARCHAR) AS v FROM patient WHERE regnum IS NOT NULL
  UNION ALL SELECT patientid, 'p' || pin FROM patient WHERE pin IS NOT NULL),
adj AS (SELECT DISTINCT a.patientid AS src, b.patientid AS dst FROM e a JOIN e b ON a.v = b.v),
reach(src, dst) AS (
  SELECT patientid, patientid FROM patient
  UNION SELECT r.src, a.dst FROM reach r JOIN adj a ON r.dst = a.src)
SELECT src AS patientid, min(dst) AS group_id FROM reach GROUP BY src"""
LAB_RESULT_COMPLETENESS = f"""SELECT c.*, i.name, round(missing_text / rows, 6) AS missing_share FROM (
  SELECT investigationid, CAST(year(startdate) AS INTEGER) AS year, count(*) AS rows,
    count(*) FILTER (WHERE result IS NULL OR {squished('result')} IN ('', 'NA')) AS missing_text,
    count(result_num) AS with_number
  FROM visitstandard GROUP BY ALL) c LEFT JOIN investigation i USING (investigationid)"""
INCIDENCE_BY_CENTRE = (STUDY.rstrip() + ", bc AS (SELECT cohort.*, confirmation.lbcntr AS centre FROM cohort "
                       "LEFT JOIN confirmation USING (id)) " + incidence_select("bc", group="centre"))
INCIDENCE_BY_GENOTYPE = STUDY + incidence_select("cohort", group="Genotype")

_BASELINE = f""", dispensings AS ({DISPENSING_HISTORY}),
cure AS (SELECT DISTINCT c.id, f.SVR12_date FROM cohort c JOIN confirmation f ON f.id = c.id),
cd4s AS (SELECT c.id, last(rslt ORDER BY labdate, rslt) AS cd4, max(labdate) AS cd4_date
  FROM cure c JOIN labs l ON l.id = c.id WHERE vid = 151 AND rslt IS NOT NULL AND labdate <= SVR12_date GROUP BY c.id),
loads AS (SELECT c.id, last({{'v': rslt, 't': rslttxt}} ORDER BY labdate, rslt NULLS FIRST, rslttxt NULLS FIRST) AS r, max(labdate) AS d
  FROM cure c JOIN labs l ON l.id = c.id WHERE vid = 157 AND labdate <= SVR12_date GROUP BY c.id),
regimens AS (SELECT c.id, last(comb ORDER BY arvgdate, arvcrdate NULLS FIRST, comb NULLS FIRST) AS regimen, max(arvgdate) AS d
  FROM cure c JOIN dispensings a ON a.id = c.id WHERE arvgdate <= SVR12_date GROUP BY c.id),
baseline AS (SELECT cure.*, cd4, cd4_date, r.v AS hiv_vl, r.t AS hiv_vl_text, loads.d AS hiv_vl_date, regimen,
    regimens.d AS regimen_date
  FROM cure LEFT JOIN cd4s USING (id) LEFT JOIN loads USING (id) LEFT JOIN regimens USING (id)) """
CURED_PATIENT_BASELINE = STUDY.rstrip() + _BASELINE + "SELECT * FROM baseline"


def category_select(name: str) -> str:
    return (f"SELECT population, '{name}' AS characteristic, {name} AS level, count(*) AS n, count(*) / any_value(size) * 100 AS percent, "
            f"NULL AS p25, NULL AS p50, NULL AS p75 FROM sized GROUP BY population, {name}")


def measure_select(name: str) -> str:
    return (f"SELECT population, '{name}' AS characteristic, NULL AS level, count({name}) AS n, count({name}) / any_value(size) * 100 AS percent, "
            + ", ".join(f"quantile_cont(CAST({name} AS DOUBLE), 0.{q}) AS p{q}" for q in (25, 50, 75)) + " FROM sized GROUP BY population")


COHORT_CHARACTERISTICS = STUDY.rstrip() + per_patient_ctes() + _BASELINE + """,
people AS (SELECT * FROM per_patient JOIN baseline USING (id)),
grouped AS (SELECT 'all' AS population, * FROM people UNION ALL
  SELECT CASE WHEN lsrslt_conf = 'Pozitive' THEN 'reinfected' ELSE 'not reinfected' END, * FROM people),
sized AS (SELECT *, count(*) OVER (PARTITION BY population) AS size FROM grouped) """ + " UNION ALL ".join(
    [category_select(c) for c in ("sex", "trrt", "agegrl", "HCVtrt_Final", "regimen")]
    + [measure_select(c) for c in ("age", "followup_time_years", "cd4")])


def repaired_number(x: str) -> str:
    bare = f"regexp_replace({x}, {_WS}, '', 'g')"
    return (f"(CASE WHEN regexp_full_match({bare}, '[0-9]{{1,10}}') THEN lpad({bare}, 11, '0') "
            f"ELSE nullif({bare}, '') END)")


REGISTRY_RECONCILIATION = STUDY.rstrip() + f""",
clinic AS (SELECT patientid, pin, {repaired_number('pin')} AS number,
  coalesce(regnum IN (SELECT id FROM resp WHERE class = 'Pozitive' AND id IS NOT NULL), false) AS positive FROM patient),
courses AS (SELECT PID, {repaired_number('PID')} AS number FROM registry),
numbers AS (SELECT number FROM courses UNION SELECT number FROM clinic WHERE positive)
SELECT number, (SELECT count(*) FROM courses c WHERE c.number = n.number) AS courses,
  (SELECT count(*) FROM clinic p WHERE p.number = n.number) AS patients,
  CASE WHEN number NOT IN (SELECT number FROM clinic WHERE number IS NOT NULL) THEN 'registry_only'
       WHEN number NOT IN (SELECT number FROM courses WHERE number IS NOT NULL) THEN 'clinic_only'
       WHEN number IN (SELECT c.number FROM courses c JOIN clinic p ON c.PID = p.pin) THEN 'linked' ELSE 'repaired' END AS status
FROM numbers n WHERE number IS NOT NULL"""

ARV_TREATMENT_EPISODES = f"""WITH dispensings AS ({DISPENSING_HISTORY}),
days AS (SELECT id, arvgdate AS day, last(comb ORDER BY arvcrdate NULLS FIRST, comb) AS regimen FROM dispensings
  WHERE id IS NOT NULL AND arvgdate IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, lag(day) OVER w AS before, lag(regimen) OVER w AS old, lead(regimen) OVER w AS next FROM days
  WINDOW w AS (PARTITION BY id ORDER BY day)),
spells AS (SELECT *, sum(CASE WHEN old = regimen AND day - before <= 180 THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY day) AS spell
  FROM marked)
SELECT id, min(day) AS start_date, max(day) AS end_date, any_value(regimen) AS regimen, count(*) AS dispensing_days,
  CASE WHEN max(day) = (SELECT max(day) FROM days d WHERE d.id = spells.id) THEN NULL
       WHEN arg_max(next, day) = any_value(regimen) THEN 'interruption' ELSE 'switch' END AS ended_by
FROM spells GROUP BY id, spell"""
RETEST_WORKLIST = STUDY.rstrip() + f""", visits AS ({VISIT_HISTORY}),
late AS (SELECT DISTINCT id, maxlbdt_conf AS last_test, CAST(DATE '2024-12-31' - maxlbdt_conf AS INTEGER) AS days_since_test,
    lsrslt_conf AS last_result FROM cohort
  WHERE DATE '2024-12-31' - maxlbdt_conf > 365 AND id NOT IN (SELECT id FROM lftcntr)
    AND id NOT IN (SELECT regnum FROM patient WHERE deathdate IS NOT NULL AND regnum IS NOT NULL)),
seen AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY vdate DESC, createdate DESC NULLS LAST, vcntr DESC NULLS LAST,
    vdoctor DESC NULLS LAST) AS n FROM visits WHERE vdate <= DATE '2024-12-31')
SELECT late.*, vdate AS last_visit, vcntr AS centre, vdoctor AS doctor FROM late LEFT JOIN seen ON seen.id = late.id AND n = 1"""

# Every followed day is a row of its own here.
_SPANS = f"""
spans AS (
  SELECT id, min(labdate) AS first_day, max(labdate) AS last_day, min(labdate) FILTER (class = 'Pozitive') AS positive_day
  FROM scr_pairs WHERE labdate < {CUTOFF} GROUP BY id)"""

NEW_HCV_INFECTIONS_BY_YEAR = f"""WITH {PATIENTS}, {LABS}, {SCREENING}, {_SPANS},
at_risk AS (SELECT * FROM spans WHERE positive_day IS DISTINCT FROM first_day),
days AS (
  SELECT id, unnest(generate_series(first_day, coalesce(positive_day, last_day) - 1, INTERVAL 1 DAY)) AS day, 1 AS days, 0 AS infections
  FROM at_risk
  UNION ALL SELECT id, positive_day, 0, 1 FROM at_risk WHERE positive_day IS NOT NULL)
SELECT year(day) AS year, count(DISTINCT id) AS patients, sum(infections) AS infections, sum(days) / 365.25 AS person_years,
  sum(infections) / nullif(sum(days) / 365.25, 0) * 100 AS incidence_rate
FROM days GROUP BY ALL"""

MORTALITY_BY_HCV_STATUS = f"""WITH {PATIENTS}, {LABS}, {SCREENING}, {confirmation_ctes()}, {_SPANS},
followed AS (
  SELECT s.*, c.SVR12_date AS cure, CASE WHEN r.lddate < {CUTOFF} THEN r.lddate END AS death
  FROM spans s JOIN screening r USING (id) LEFT JOIN confirmation c USING (id)),
days AS (
  SELECT *, unnest(generate_series(first_day, coalesce(death, {CUTOFF}) - 1, INTERVAL 1 DAY)) AS day, 1 AS days, 0 AS deaths FROM followed
  UNION ALL SELECT *, death, 0, 1 FROM followed WHERE death >= first_day)
SELECT CASE WHEN day >= cure THEN 'cured' WHEN day >= positive_day THEN 'positive' ELSE 'negative' END AS status,
  count(DISTINCT id) AS patients, sum(deaths) AS deaths, sum(days) / 365.25 AS person_years,
  sum(deaths) / nullif(sum(days) / 365.25, 0) * 100 AS death_rate
FROM days GROUP BY ALL"""

CLINIC_DATE_AUDIT = """WITH dated AS (
  SELECT patientid, 'visit' AS source, visitdate AS day FROM visit
  UNION ALL SELECT patientid, 'visitstandard', startdate FROM visitstandard JOIN visit USING (visitid)
  UNION ALL SELECT patientid, 'visitscreening', screeningdate FROM visitscreening JOIN visit USING (visitid)
  UNION ALL SELECT patientid, 'arvpatient', arvgetdate FROM arvpatient),
known AS (SELECT patientid, source, CAST(day AS DATE) AS day, birthdate, deathdate FROM dated JOIN patient USING (patientid)),
broken AS (
  SELECT patientid, source, 'before_birth' AS rule FROM known WHERE day < birthdate
  UNION ALL SELECT patientid, source, 'after_death' FROM known WHERE day > deathdate
  UNION ALL SELECT patientid, source, 'future' FROM known WHERE day > DATE '2025-07-31')
SELECT patientid, source, rule, count(*) AS n FROM broken GROUP BY ALL"""
