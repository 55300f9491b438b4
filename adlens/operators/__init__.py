"""DataFrame operators over campaign, plan and model tables."""
