"""Referral graph analysis: chains, cycles, influence and clusters of linked referrals."""
