"""Detection of potential referral programme abuse."""
