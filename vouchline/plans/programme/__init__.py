"""Referral programme metrics by referrer, club, month and cohort."""
