"""End-to-end jobs that process basket files, exposed as CLI commands."""
