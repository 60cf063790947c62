"""The alert feed and its downstream consumers: notifications, a dashboard and audits."""
