"""Registry of monitors by name. Each takes a review and a folder for its checkpoint and tables."""

from collections.abc import Callable

from rollcall.plans.review import Review
from rollcall.streaming import alerts, directory, intake
from rollcall.streaming.monitor import Monitor

MONITORS: dict[str, Callable[[Review, str], Monitor]] = {
    "account_state": directory.AccountStateMonitor,
    "daily_activity": directory.DailyActivityMonitor,
    "group_additions": alerts.GroupAdditionMonitor,
    "orphan_logons": alerts.OrphanLogonMonitor,
    "dormant_logons": alerts.DormantLogonMonitor,
    "bad_password_bursts": alerts.BadPasswordBurstMonitor,
    "admin_after_disable": alerts.AdminAfterDisableMonitor,
    "file_intake": intake.FileIntake,
}
