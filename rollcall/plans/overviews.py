"""Summaries that combine multiple reports.

These only need to know whether a login or person appears in a report, so they reuse the reports'
conditions rather than their output rows, where duplicate names and logins cause join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators import changes, hierarchy, summaries
from rollcall.operators.relational import union_all, with_match
from rollcall.plans.review import Review


def get_login_findings(review: Review) -> DataFrame:
    """Return ``report``, ``login`` and nullable ``group_name`` for the nine login-level reports."""
    review.ignore_repeats().share_recovery().share("review_population", "master_logins")
    unknown_titles = changes.filter_unknown_titles(
        review.review_population, review.baseline
    )
    reports = {
        **review.reports("group_additions", "new_hires", "orphan_accounts"),
        "ownerless_admins": review.ownerless_admins.withColumnRenamed(
            "admin_login", "login"
        ),
        "title_changes": with_match(unknown_titles, review.baseline, "name"),
    }
    findings = [df.withColumn("report", F.lit(name)) for name, df in reports.items()]
    audit_findings = with_match(
        review.failed_audits, review.master_logins, "login"
    ).toDF("login", "report")
    return union_all([*findings, audit_findings]).select(
        "report", "login", "group_name"
    )


def findings_per_login(review: Review) -> DataFrame:
    """Aggregate the output of ``get_login_findings`` to one row per login."""
    return summaries.findings_per_login(get_login_findings(review))


def department_scorecard(review: Review) -> DataFrame:
    """Count the people in the main reports by office, by department and in total."""
    review.ignore_repeats().share("unmatched_people").share(
        "access_master", "review_population"
    )
    credential_findings = review.failed_audits.filter(
        "audit != 'password_not_required'"
    )
    return summaries.department_scorecard(
        review.hr,
        with_account=review.access_master,
        on_worklist=review.unmatched_people,
        newly_hired=review.new_hires,
        with_added_groups=review.group_additions,
        with_admin=with_match(review.access_master, review.admins_by_owner, "login"),
        with_credential_finding=with_match(
            review.access_master, credential_findings, "login"
        ),
    )


def supervisor_rollup(review: Review) -> DataFrame:
    """Count people on the worklist and people with stale logons in each manager's organisation."""
    stale_logons = review.ignore_repeats().failed_audits.filter(
        "audit = 'stale_logons'"
    )
    return hierarchy.supervisor_rollup(
        review.supervisors,
        on_worklist=review.unmatched_people,
        with_stale_logon=with_match(review.access_master, stale_logons, "login"),
    )
