"""Example user programs for the script and custom-aggregate jobs."""
