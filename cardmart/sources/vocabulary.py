"""Default label aliases, used when a source directory does not provide its own."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.schemas import SCHEMAS

# For each categorical column, maps each canonical label to its known aliases.
# Aliases are matched exactly, after the column's whitespace has been normalized.
KNOWN_SPELLINGS = {
    "employment_status": {
        "Employed": ["EMPLOYED", "employed", "Empl0yed"],
        "Retired": ["RETIRED", "retired", "Ret.", "Retird"],
        "Self-Employed": [
            "SELF EMPLOYED",
            "SELF-EMPLOYED",
            "self-employed",
            "Self-Employd",
        ],
        "Student": ["STUDENT", "student", "Studnt"],
        "Unemployed": ["UNEMPLOYED", "unemployed", "Un-employed", "Unemployd"],
    },
    "education_level": {
        "Associate Degree": [
            "ASSOCIATE DEGREE",
            "associate degree",
            "Assoc Degree",
            "Associate",
            "Associate deg.",
            "Associate Degree Deg",
            "Associate Degree Degree",
        ],
        "Bachelor Degree": [
            "BA/BS",
            "BACHELOR DEGREE",
            "Bachelor",
            "Bachelors",
            "Bachelor Degrees",
            "Bachelor's Degree",
        ],
        "Doctorate": ["DOCTORATE"],
        "High School": ["HS", "HIGH SCHOOL", "high school", "Highschool", "highschool"],
        "Masters Degree": [
            "MS/MA",
            "MASTER DEGREE",
            "Master Degree",
            "master degree",
            "Master's Degree",
            "Masters",
            "masters degree",
            "Masters Degree Degree",
        ],
    },
    "card_brand": {
        "American Express": ["AMEX", "Amex", "amex"],
        "Discover": ["DISCOVER", "discover"],
        "Mastercard": ["MASTERCARD", "MasterCard", "mastercard"],
        "Visa": ["VISA", "visa", "V", "V!sa", "VVisa", "Vis", "Vissa", "visa-card"],
        "Unknown": ["unknown"],
    },
    "card_type": {
        "Credit": [
            "CREDIT",
            "credit",
            "CrEdIt",
            "CC",
            "CR",
            "CRED",
            "Card-Credit",
            "CreditCard",
            "Cedit",
            "Crdeit",
            "Credt",
        ],
        "Debit": [
            "DEBIT",
            "debit",
            "DeBiT",
            "D",
            "DB",
            "DEB",
            "BankDebit",
            "DebitCard",
            "Debiit",
            "Debti",
            "Deibt",
        ],
        "Debit (Prepaid)": [
            "DB-PP",
            "DP",
            "DPP",
            "PPD",
            "Prepaid",
            "DebitPrepaid",
            "PrepaidDebit",
            "DEBIT(PREPAID)",
            "debit(prepaid)",
            "DeBiT(PrePaid)",
            "Debit(PREPAID)",
            "Debit(Prepaid)",
            "Debit(Prepaid)Card",
            "Debit(Prepayed)",
            "Debit(Prepiad)",
            "Debti(Prepaid)",
            "Debti(Prepiad)",
        ],
        "Unknown": ["unknown"],
    },
    "issuer_bank_name": {
        "Ally Bank": ["ALLY BANK", "ally bank", "Ally Bk"],
        "Bank of America": ["BANK OF AMERICA", "bank of america", "Bk of America"],
        "Capital One": ["CAPITAL ONE", "capital one"],
        "Citi": ["CITI", "citi"],
        "Discover Bank": ["DISCOVER BANK", "discover bank", "Discover Bk"],
        "JPMorgan Chase": [
            "JPMORGAN CHASE",
            "jpmorgan chase",
            "JP Morgan Chase",
            "CHASE BANK",
            "Chase Bank",
            "chase bank",
            "Chase Bk",
        ],
        "PNC Bank": ["PNC BANK", "pnc bank", "PNC Bk"],
        "Truist": ["TRUIST", "truist"],
        "U.S. Bank": ["U.S. BANK", "u.s. bank", "U.S. Bk"],
        "Wells Fargo": ["WELLS FARGO", "wells fargo"],
    },
    "issuer_bank_state": {
        "CA": ["California", "ca"],
        "IL": ["Illinois", "il"],
        "MI": ["Michigan", "mi"],
        "MN": ["Minnesota", "mn"],
        "NC": ["North Carolina", "nc"],
        "NY": ["New York", "ny"],
        "PA": ["Pennsylvania", "pa"],
        "VA": ["Virginia", "va"],
    },
    "issuer_bank_type": {
        "National": ["NATIONAL", "national", "National Bank"],
        "Online": ["ONLINE", "online", "Online Bank", "Online Only"],
        "Regional": ["REGIONAL", "regional", "Regional Bank"],
    },
    "issuer_risk_rating": {
        "Low": ["LOW", "low", "Low Risk"],
        "Medium": ["MEDIUM", "medium", "Med"],
        "High": ["HIGH", "high", "High Risk"],
    },
}


def default_aliases(spark: SparkSession) -> DataFrame:
    """Return ``KNOWN_SPELLINGS`` as a DataFrame with the ``label_aliases`` schema."""
    rows = [
        (field, alias, label)
        for field, aliases_by_label in KNOWN_SPELLINGS.items()
        for label, aliases in aliases_by_label.items()
        for alias in aliases
    ]
    return spark.createDataFrame(rows, SCHEMAS["label_aliases"])
