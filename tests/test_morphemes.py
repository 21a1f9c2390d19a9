"""Tests for stemming, using real, hand-labelled Korean words."""

from moodtide.operators import morphemes
from moodtide.session import create_small_dataframe

# Maps each stem to its surface forms. The last few conjugate irregularly, which the rules do not cover.
WORD_FORMS = {
    "돈": "돈 돈을 돈이 돈은 돈도 돈으로",
    "집": "집 집이 집을 집에 집에서",
    "법": "법이 법을 법은 법과",
    "물": "물이 물을 물로",
    "차": "차가 차를 차는 차로",
    "것": "것은 것이",
    "말": "말을",
    "정부": "정부 정부가 정부는 정부의 정부에서 정부에서는 정부와",
    "국민": "국민 국민이 국민을 국민들이 국민에게 국민들",
    "대통령": "대통령이 대통령은 대통령도 대통령입니다",
    "나라": "나라 나라가 나라를 나라냐 나라다",
    "세금": "세금 세금으로 세금만 세금을",
    "반대": "반대 반대한다 반대하는 반대합니다",
    "서울": "서울 서울로 서울까지",
    "전문": "전문",
    "전문가": "전문가 전문가는 전문가들이",
    "경기": "경기 경기가 경기를",
    "경기도": "경기도 경기도에서 경기도는",
    "어린": "어린",
    "어린이": "어린이",
    "국가": "국가 국가가 국가의",
    "물가": "물가 물가가",
    "사과": "사과 사과를",
    "마을": "마을 마을에",
    "고양이": "고양이",
    "속도": "속도 속도가",
    "민주주의": "민주주의 민주주의를",
    "사고": "사고 사고가 사고를",
    "바다": "바다",
    "먹다": "먹다 먹었다 먹는다 먹고 먹으면 먹은 먹습니다",
    "받다": "받았다 받는 받고 받아서",
    "좋다": "좋다 좋은 좋네요 좋지만 좋겠다",
    "믿다": "믿는다 믿고 믿을 믿었는데",
    "가다": "간다 갔다 갑니다 가면",
    "사다": "산다 샀다 사면서",
    "만들다": "만들고 만들면 만들었다",
    "지키다": "지킨다 지키고 지키는 지켰다",
    "듣다": "듣고 듣는다 듣지 들었다",
    "어렵다": "어렵다 어렵고 어렵지만 어려운",
}


def get_stems(spark, word_counts):
    segmented_df = morphemes.segment_words(
        create_small_dataframe(
            spark, word_counts.items(), "word string, word_count long"
        )
    )
    return dict(segmented_df.select("word", "stem").collect())


def test_stems_match_labels_except_for_known_limitations(spark):
    expected = {
        word: stem for stem, words in WORD_FORMS.items() for word in words.split()
    }
    actual = get_stems(spark, dict.fromkeys(expected, 10))
    assert len(expected) > 120
    # Besides the irregular forms, 물가가 and 속도가 fail: with only the bare noun as evidence, they are indistinguishable from words like 전문가.
    assert {word for word in expected if actual[word] != expected[word]} == {
        "지켰다",
        "들었다",
        "어려운",
        "물가가",
        "속도가",
    }


def test_rare_forms_do_not_affect_segmentation(spark):
    word_counts = {
        "전문가": 500,
        "전문": 40,
        "화가": 300,
        "화를": 1,
        "화는": 1,
        "정부가": 900,
        "정부는": 700,
        "정부가가": 1,
    }
    actual = get_stems(spark, word_counts)
    assert [actual[word] for word in ("전문가", "화가", "정부가")] == [
        "전문가",
        "화가",
        "정부",
    ]
