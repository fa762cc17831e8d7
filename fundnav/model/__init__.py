"""The dimensional model: staging, three dimensions, two transaction facts and three NAV facts."""
